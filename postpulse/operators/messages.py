"""The post topic: encode posts as keyed JSON messages, and decode and validate
messages back into typed posts, with a reject table for the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions import jsonval as J
from postpulse.functions.timefmt import iso_utc_z
from postpulse.schemas import POST_FIELDS

REQUIRED = ["id", "title", "author", "score", "num_comments", "created_at", "fetched_at"]
_HEX_LETTER_CONTROLS = ["000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"]


def _json_text(c: Column) -> Column:
    """Compact JSON with nulls kept and lower-case hex in \\u escapes."""
    out = F.to_json(c, {"ignoreNullFields": "false"})
    for code in _HEX_LETTER_CONTROLS:
        # Only a real escape: the backslash before 'u' is not itself escaped.
        out = F.regexp_replace(out, r"(?<!\\)((?:\\\\)*)\\u" + code, "$1\\\\u" + code.lower())
    return out


def post_json(extra: list[Column] | None = None) -> Column:
    """The post's nine fields (times as ISO-8601 UTC 'Z' text), then any extra fields."""
    fields = [F.col(c) for c in POST_FIELDS]
    fields[7] = iso_utc_z("created_at").alias("created_at")
    fields[8] = iso_utc_z("fetched_at").alias("fetched_at")
    return _json_text(F.struct(*fields, *(extra or [])))


def encode_messages(posts: DataFrame, keep: list[str] | None = None,
                    extra: list[Column] | None = None) -> DataFrame:
    """Key: the id as decimal UTF-8 text.  Value: the post as compact UTF-8 JSON."""
    return posts.select(*(keep or []),
                        F.col("id").cast("string").cast("binary").alias("key"),
                        F.encode(post_json(extra), "UTF-8").alias("value"))


def _parsed(messages: DataFrame) -> DataFrame:
    text = F.col("value").cast("string")
    v = F.when(F.col("value").isNotNull() & F.is_valid_utf8(text), F.try_parse_json(text))
    return messages.withColumn("__v", v)


def _checks(v: Column) -> dict[str, Column]:
    typed = {
        "id": J.as_integer(v, "id"),
        "title": J.as_string(v, "title"),
        "text": J.as_string(v, "text"),
        "url": J.as_string(v, "url"),
        "author": J.as_string(v, "author"),
        "score": J.as_integer(v, "score"),
        "num_comments": J.as_integer(v, "num_comments"),
        "created_at": J.as_timestamp(v, "created_at"),
        "fetched_at": J.as_timestamp(v, "fetched_at"),
    }
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    missing = F.array_contains(F.array(*[J.present(v, f) for f in REQUIRED]), False)
    good_types = (F.aggregate(F.array(*[typed[f].isNotNull().cast("int") for f in REQUIRED]), F.lit(0),
                              lambda a, x: a + x) == len(REQUIRED))
    good_types &= J.is_string_or_null(v, "text") & J.is_string_or_null(v, "url")
    error = (F.when(~is_object, F.lit("invalid_json"))
             .when(missing, F.lit("missing_field"))
             .when(~good_types, F.lit("bad_type")))
    return {"typed": F.struct(*[typed[f].alias(f) for f in POST_FIELDS]), "error": error}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Every message with ``error`` (null when valid) and the typed ``post`` struct.

    Both come out of a one-row generator: a filter on ``error`` cannot be
    pushed below it, so the JSON is parsed and checked once per message rather
    than once per use of each check in a pushed-down filter."""
    parsed = _parsed(messages)
    c = _checks(F.col("__v"))
    checked = F.inline(F.array(F.struct(c["typed"].alias("post"), c["error"].alias("error"))))
    return parsed.select(*[col for col in parsed.columns if col != "__v"], checked)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Valid messages as typed posts with their position; strings exactly as sent."""
    return (validate_messages(messages).where(F.col("error").isNull())
            .select("partition", "offset", "timestamp", *[F.col(f"post.{f}").alias(f) for f in POST_FIELDS]))


def decode_rejects(messages: DataFrame) -> DataFrame:
    """Invalid messages with position and error kind."""
    return (validate_messages(messages).where(F.col("error").isNotNull())
            .select("partition", "offset", "timestamp", "error"))


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both outputs from one validation pass (persist the input to read it once)."""
    checked = validate_messages(messages)
    good = (checked.where(F.col("error").isNull())
            .select("partition", "offset", "timestamp", *[F.col(f"post.{f}").alias(f) for f in POST_FIELDS]))
    bad = checked.where(F.col("error").isNotNull()).select("partition", "offset", "timestamp", "error")
    return good, bad


def conform_posts(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The declared post schema plus the message position (and any ``keep``
    columns), whatever the values."""
    return decoded.select(*keep,
        F.col("partition").cast("int"), F.col("offset").cast("bigint"),
        F.col("id").cast("bigint"), F.col("title").cast("string"), F.col("text").cast("string"),
        F.col("url").cast("string"), F.col("author").cast("string"), F.col("score").cast("bigint"),
        F.col("num_comments").cast("bigint"), F.col("created_at").cast("timestamp"),
        F.col("fetched_at").cast("timestamp")).select("partition", "offset", *POST_FIELDS, *keep)
