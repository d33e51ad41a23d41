"""The API's answers as batch jobs over tables of requests: predictions, post
lookups against the cache as it stood at request time, and stats lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.text import post_type
from postpulse.functions.timefmt import iso_utc_micros, space_iso_utc
from postpulse.operators.common import asof_latest
from postpulse.operators.history import CACHE_TTL_SECONDS
from postpulse.operators.sentiment import LexiconModel

MAX_BATCH_TEXTS = 100
POST_PATH = r"^/posts/([0-9]+)\z"


def serve_predict_calls(calls: DataFrame, model: LexiconModel) -> DataFrame:
    """One row per answered text (list order kept) or one error row per rejected call.

    ``/predict`` scores any non-null text, blank included; ``/batch_predict``
    scores lists of up to 100 non-null texts with the blank guard."""
    single = calls.where(F.col("route") == "/predict")
    batch = calls.where(F.col("route") == "/batch_predict")
    error_cols = ["request_id", F.lit(0).alias("position"), F.lit(None).cast("string").alias("text"),
                  F.lit(None).cast("string").alias("sentiment_label"),
                  F.lit(None).cast("double").alias("sentiment_score"),
                  F.col("received_at").alias("timestamp")]

    s_ok = single.where(F.col("text").isNotNull())
    answered_single = model.add_scores(s_ok, "text", guard_blank=False).select("request_id", F.lit(0).alias("position"), "text",
                                  "sentiment_label", "sentiment_score",
                                  F.col("received_at").alias("timestamp"),
                                  F.lit(None).cast("string").alias("error"))
    single_errors = single.where(F.col("text").isNull()).select(*error_cols, F.lit("invalid_body").alias("error"))

    has_null = F.exists("texts", lambda t: t.isNull())
    error = (F.when(F.col("texts").isNull() | has_null, F.lit("invalid_body"))
             .when(F.size("texts") > MAX_BATCH_TEXTS, F.lit("batch_too_large")))
    b = batch.withColumn("error", error)
    batch_errors = b.where(F.col("error").isNotNull()).select(*error_cols, "error")
    items = (b.where(F.col("error").isNull())
             .select("request_id", "received_at", F.posexplode("texts").alias("position", "text")))
    answered_batch = model.add_scores(items, "text").select("request_id", F.col("position").cast("int").alias("position"), "text",
                                  "sentiment_label", "sentiment_score",
                                  F.col("received_at").alias("timestamp"),
                                  F.lit(None).cast("string").alias("error"))
    return (answered_single.unionByName(single_errors).unionByName(answered_batch)
            .unionByName(batch_errors)
            .withColumn("position", F.col("position").cast("int")))


def prediction_counts(answers: DataFrame, model_name: str) -> DataFrame:
    """Answered predictions per model and label; rejected calls count nothing."""
    return (answers.where(F.col("error").isNull())
            .groupBy("sentiment_label").agg(F.count(F.lit(1)).alias("predictions"))
            .select(F.lit(model_name).alias("model_name"), "sentiment_label", "predictions"))


def post_lookups(log: DataFrame) -> DataFrame:
    """GET /posts/{digits} requests, each request_id once."""
    req = log.where((F.col("method") == "GET") & F.col("path").rlike(POST_PATH)).dropDuplicates(["request_id"])
    return req.select("request_id", "ts",
                      F.regexp_extract("path", POST_PATH, 1).try_cast(T.LongType()).alias("post_id"))


def serve_post_lookups(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Each lookup answered from the cache as it stood at the request time: the
    post's newest write at or before ``ts``, live while ``ts < written_at + 24 h``.

    An as-of join over hourly (post, time bucket) partitions, so a hot post is
    split by hour rather than landing in one task."""
    values = ["title", "author", "score", "num_comments", "text", "created_at"]
    joined = asof_latest(requests, history.withColumnRenamed("id", "post_id"), ["post_id"], "ts", "written_at",
                         ["fetched_at"], values, lookback_seconds=CACHE_TTL_SECONDS)
    live = F.col("match").isNotNull() & (F.col("ts") < F.col("match.written_at")
                                         + F.make_dt_interval(secs=F.lit(CACHE_TTL_SECONDS)))
    m = F.when(live, F.col("match"))
    return joined.select(
        "request_id", "post_id", live.alias("found"),
        m["title"].alias("title"), m["author"].alias("author"), m["score"].alias("score"),
        m["num_comments"].alias("num_comments"),
        F.when(live, post_type(F.col("match.text"))).alias("post_type"),
        F.when(live, space_iso_utc(F.col("match.created_at"))).alias("created_at"))


def stats_requests(log: DataFrame) -> DataFrame:
    return (log.where((F.col("method") == "GET") & (F.col("path") == "/stats"))
            .dropDuplicates(["request_id"]).select("request_id", "ts"))


def serve_stats_requests(requests: DataFrame, stats: DataFrame) -> DataFrame:
    """Each /stats request answered with the newest batch written at or before it;
    requests before the first batch get no row."""
    values = ["batch_id", "last_batch_size", "avg_score", "total_posts_cached"]
    joined = asof_latest(requests, stats, [], "ts", "batch_time", ["batch_id"], values)
    return (joined.where(F.col("match").isNotNull())
            .select("request_id", "match.batch_id", "match.last_batch_size",
                    iso_utc_micros(F.col("match.batch_time")).alias("last_batch_time"),
                    "match.avg_score", "match.total_posts_cached"))
