"""Link tool calls of conversations to their results and write them as canonical JSON."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.shared import staged

KEY = ["conv_id", "call_id"]
# A text argument of this form stands for the result of another call.
REFERENCE = "$result:"
TYPES = {"object": dict, "array": list, "string": str, "integer": int, "number": (int, float), "boolean": bool,
         "null": type(None)}


def schema_errors(value: object, schema: dict, at: str = "$") -> list[str]:
    """What is wrong with ``value``: type, enum, minimum, maximum, required, properties,
    additionalProperties and items of a JSON schema; other keywords are ignored."""
    kind = schema.get("type")
    if kind in TYPES and (not isinstance(value, TYPES[kind]) or kind in ("integer", "number") and isinstance(value, bool)):
        return [f"{at}: not {kind}"]
    errors = [f"{at}: not in enum"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        errors += [f"{at}: under minimum"] if value < schema.get("minimum", value) else []
        errors += [f"{at}: over maximum"] if value > schema.get("maximum", value) else []
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}.{name}: missing" for name in schema.get("required", []) if name not in value]
        for name in sorted(value):
            if name in known:
                errors += schema_errors(value[name], known[name], f"{at}.{name}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}.{name}: unknown")
    if isinstance(value, list) and isinstance(schema.get("items"), dict):
        errors += [e for k, item in enumerate(value) for e in schema_errors(item, schema["items"], f"{at}[{k}]")]
    return errors


def references(value: object) -> set[str]:
    """Ids of the calls whose results ``value`` uses."""
    if isinstance(value, str):
        return {value[len(REFERENCE):]} if value.startswith(REFERENCE) else set()
    parts = value.values() if isinstance(value, dict) else value if isinstance(value, list) else ()
    return set().union(*map(references, parts))


def canonical(value: object) -> str:
    """JSON with sorted keys and no blanks between tokens."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def call_levels(needs: DataFrame) -> DataFrame:
    """Topological levels from ``needs`` (conv_id, call_id, needed_id): (conv_id, call_id, level).

    A call without needs is not listed: its level is 0.  Others are one above the highest
    call they need; calls in or behind a cycle have level null.  Each round drops the
    needs that are met, so there are as many rounds as the longest chain has calls.
    """
    live, level, found = staged(needs.distinct(), "call-needs"), 0, None
    while size := live.count():
        level += 1
        blocked = live.select(*KEY).distinct()
        still = staged(live.join(blocked.withColumnRenamed("call_id", "needed_id"), ["conv_id", "needed_id"], "left_semi"),
                       "call-needs")
        stuck = still.count() == size
        row = blocked.withColumn("level", F.lit(1 << 30 if stuck else level))
        found = row if found is None else found.union(row)
        live = still.limit(0) if stuck else still
    if found is None:
        return needs.select(*KEY, F.lit(0).alias("level"))
    highest = F.max("level")
    return found.groupBy(*KEY).agg(F.when(highest < 1 << 30, highest).alias("level"))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Each tool call with its result, place in the order of execution, and canonical JSON.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text).  ``results``: conv_id,
    turn, call_id, content.  ``tools``: name, schema (JSON text of the arguments' schema).
    Returns one row per call, and per result without a call: conv_id, call_id, turn, name,
    ``level`` (calls of a lower level come first; null in a cycle), ``errors`` and
    ``message``, the canonical JSON of id, name, arguments and result.

    Of several results of one call, the first by (turn, content) counts.  Repeated calls
    each get a row, and of several schemas of a tool the smallest text counts.  Errors: no call, no result, unknown tool, arguments that are no JSON
    (or nested too deeply) or break the schema, an unknown reference, a cycle.  A null conv_id or call_id links
    with nothing.
    """
    @F.pandas_udf("array<string>")
    def needed(arguments: pd.Series) -> pd.Series:
        def of(text: str | None) -> list[str]:
            try:
                return sorted(references(json.loads(text or "null")))
            except (ValueError, RecursionError):
                return []
        return pd.Series([of(a) for a in arguments], dtype=object)

    @F.pandas_udf("errors array<string>, message string")
    def written(rows: pd.DataFrame) -> pd.DataFrame:
        made = []
        for row in rows.itertuples(index=False):
            errors, value = [], None
            if row.called:
                try:
                    value = json.loads(row.arguments or "")
                    list(references(value))  # as deep as any later step goes
                    errors += schema_errors(value, json.loads(row.schema)) if row.schema else []
                except ValueError:
                    errors.append("arguments are not JSON")
                except RecursionError:
                    value = None
                    errors.append("arguments are nested too deeply")
                errors += [] if row.schema else ["unknown tool"]
                errors += ["unknown reference"] if row.lost else []
                errors += ["cycle"] if row.cyclic else []
            else:
                errors.append("no call")
            errors += [] if row.answered else ["no result"]
            made.append((errors, canonical({"id": row.call_id, "name": row.name, "arguments": value,
                                            "result": row.content})))
        return pd.DataFrame(made, columns=["errors", "message"])

    asked = staged(calls.select(*KEY, "turn", "name", "arguments", needed("arguments").alias("needs")), "tool-calls")
    ids = asked.select(*KEY).where("conv_id is not null and call_id is not null").distinct()
    needs = asked.select(*KEY, F.explode("needs").alias("needed_id"))
    known = staged(needs.join(ids.withColumnRenamed("call_id", "needed_id"), ["conv_id", "needed_id"], "left_semi")
                   .select(*KEY, "needed_id").distinct(), "tool-needs")
    levels = call_levels(known).withColumn("listed", F.lit(True))
    lost = needs.join(known, [*KEY, "needed_id"], "left_anti").select(*KEY).distinct().withColumn("lost", F.lit(True))
    answers = (results.groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("answer"))
               .select(*KEY, F.col("answer.turn").alias("answer_turn"), "answer.content", F.lit(True).alias("answered")))
    linked = (asked.withColumn("called", F.lit(True)).join(answers, KEY, "full_outer")
              .join(levels, KEY, "left").join(lost, KEY, "left")
              .join(tools.groupBy("name").agg(F.min("schema").alias("schema")), "name", "left"))
    flags = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("called", "answered", "lost", "listed")}
    ready = (linked.withColumns(flags).withColumn("cyclic", F.col("listed") & F.col("level").isNull())
             .withColumn("level", F.when(F.col("called") & ~F.col("cyclic"), F.coalesce("level", F.lit(0)))))
    fields = ["call_id", "name", "arguments", "schema", "content", "called", "answered", "lost", "cyclic"]
    return (ready.withColumn("made", written(F.struct(*fields)))
            .select(*KEY, F.coalesce("turn", "answer_turn").alias("turn"), "name", "level", "made.errors", "made.message"))
