"""Plans over the post history: scoring, replay removal, cache, stats and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.text import input_text, post_type
from postpulse.operators import history as H
from postpulse.operators import metrics as M
from postpulse.operators.sentiment import enrich_posts as _enrich
from postpulse.operators.sentiment import score_texts as _score_texts
from postpulse.plans.common import DEFAULT_NOW, MODEL_NAME, lexicon_model, table
from postpulse.schemas import POST_HISTORY
from postpulse.session import new_run_dir
from postpulse.sources.sinks import write_history_days, write_metric_log

METRIC_LOG = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("model_name", T.StringType()),
    T.StructField("logged_at", T.TimestampType()), T.StructField("log_date", T.StringType())])


def _history(spark, base_dir):
    return table(spark, base_dir, "post_history")


def select_input_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return _history(spark, base_dir).select("id", "batch_id", "fetched_at",
                                            input_text("text", "title").alias("input_text"))


def derive_post_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return _history(spark, base_dir).select("id", "batch_id", "fetched_at", post_type("text").alias("post_type"))


def score_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _score_texts(select_input_text(spark, base_dir), lexicon_model(spark, base_dir))


def enrich_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _enrich(_history(spark, base_dir), lexicon_model(spark, base_dir))


def dedup_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.dedup_history(_history(spark, base_dir))


def latest_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.latest_posts(_history(spark, base_dir))


def expire_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.expire_posts(_history(spark, base_dir), DEFAULT_NOW)


def cache_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.cache_records(H.dedup_history(_history(spark, base_dir)))


def batch_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.batch_stats(_history(spark, base_dir))


def latest_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.latest_stats(H.batch_stats(_history(spark, base_dir)), DEFAULT_NOW)


def scored_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """True batch rows of the history, scored."""
    return _enrich(H.dedup_history(_history(spark, base_dir)), lexicon_model(spark, base_dir))


def label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.label_counts(scored_batches(spark, base_dir))


def batch_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.batch_metrics(scored_batches(spark, base_dir))


def batch_sentiment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.batch_sentiment_summary(scored_batches(spark, base_dir))


def metric_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch metrics appended to a metric table keyed by batch, read back."""
    true_rows = H.dedup_history(_history(spark, base_dir))
    scored = _enrich(true_rows, lexicon_model(spark, base_dir))
    times = true_rows.groupBy("batch_id").agg(F.min("written_at").alias("batch_time"))
    path = new_run_dir(spark, "metric-log")
    write_metric_log(M.metric_log(scored, times, MODEL_NAME), path)
    return spark.read.schema(METRIC_LOG).parquet(path).drop("log_date")


def sentiment_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = H.latest_posts(_history(spark, base_dir))
    return M.sentiment_over_time(_enrich(latest, lexicon_model(spark, base_dir)), "created_at", "hour")


def write_history_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """True batch rows written under the UTC date of each batch's first write."""
    path = new_run_dir(spark, "history")
    write_history_days(H.dedup_history(_history(spark, base_dir)), path)
    schema = T.StructType(list(POST_HISTORY.fields) + [T.StructField(c, T.StringType()) for c in ("year", "month", "day")])
    return spark.read.schema(schema).parquet(path)


def trending_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten posts that gained the most votes on each day, with their sentiment."""
    top = H.daily_gains(H.dedup_history(_history(spark, base_dir)))
    return _enrich(top, lexicon_model(spark, base_dir)).select(
        "day", "place", "id", "gain", "score", "title", "sentiment_label")
