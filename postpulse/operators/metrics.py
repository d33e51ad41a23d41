"""Per-batch sentiment metrics and the sentiment dashboard series.

Means are exact: confidences have 4 decimals, so they are summed as decimals and
divided once, and no split of rows across tasks can change a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.sentiment import NEGATIVE, NEUTRAL, POSITIVE


def _exact_mean(c: str):
    return F.sum(F.col(c).cast("decimal(38,4)")).cast("double") / F.count(c).cast("double")


def label_counts(scored: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Rows per batch and present label, named count_<label>."""
    return (scored.groupBy(batch, "sentiment_label").agg(F.count(F.lit(1)).alias("posts"))
            .select(batch, "sentiment_label",
                    F.concat(F.lit("count_"), F.lower("sentiment_label")).alias("metric"), "posts"))


def batch_metrics(scored: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Per batch: size, mean and minimum confidence (NEUTRAL zeros included), mean score."""
    return scored.groupBy(batch).agg(
        F.count(F.lit(1)).alias("batch_size"),
        _exact_mean("sentiment_score").alias("avg_confidence"),
        F.min("sentiment_score").alias("min_confidence"),
        _exact_mean("score").alias("avg_post_score"),
    )


def _label_count(label: str):
    return F.count_if(F.col("sentiment_label") == F.lit(label)).cast("bigint")


def batch_sentiment_summary(scored: DataFrame, batch: str = "batch_id") -> DataFrame:
    """One row per batch: label counts beside the batch metrics (a single aggregation)."""
    return scored.groupBy(batch).agg(
        F.count(F.lit(1)).alias("size"),
        _label_count(POSITIVE).alias("positive"),
        _label_count(NEGATIVE).alias("negative"),
        _label_count(NEUTRAL).alias("neutral"),
        _exact_mean("sentiment_score").alias("avg_confidence"),
        F.min("sentiment_score").alias("min_confidence"),
        _exact_mean("score").alias("avg_post_score"),
    )


def metric_log(scored: DataFrame, batch_times: DataFrame, model_name: str,
               batch: str = "batch_id") -> DataFrame:
    """The tracking log: one named value per batch and metric, with the model name
    and the batch time.  Label counts and batch metrics come from one pass."""
    summary = batch_sentiment_summary(scored, batch)
    counts = [F.struct(F.lit(f"count_{lab.lower()}").alias("metric"), F.col(lab.lower()).cast("double").alias("value"),
                       (F.col(lab.lower()) > 0).alias("present"))
              for lab in (POSITIVE, NEGATIVE, NEUTRAL)]
    scalars = [F.struct(F.lit(name).alias("metric"), F.col(src).cast("double").alias("value"), F.lit(True).alias("present"))
               for name, src in (("batch_size", "size"), ("avg_confidence", "avg_confidence"),
                                 ("min_confidence", "min_confidence"), ("avg_post_score", "avg_post_score"))]
    rows = (summary.select(batch, F.explode(F.array(*counts, *scalars)).alias("m"))
            .where(F.col("m.present")).select(batch, "m.metric", "m.value"))
    return (rows.join(batch_times.select(batch, F.col("batch_time").alias("logged_at")), batch)
            .select(batch, "metric", "value", F.lit(model_name).alias("model_name"), "logged_at"))


def sentiment_over_time(scored: DataFrame, time: str = "created_at", unit: str = "hour",
                        with_shares: bool = True, bucket: str = "bucket_start") -> DataFrame:
    """Per UTC time bucket: total and per-label counts, optionally with shares."""
    out = scored.groupBy(F.date_trunc(unit, time).alias(bucket)).agg(
        F.count(F.lit(1)).alias("total"),
        _label_count(POSITIVE).alias("positive"),
        _label_count(NEGATIVE).alias("negative"),
        _label_count(NEUTRAL).alias("neutral"),
    )
    if with_shares:
        out = out.withColumns({f"{lab}_share": F.col(lab) / F.col("total")
                               for lab in ("positive", "negative", "neutral")})
    return out
