"""Plans that run a streaming job over a landed table and return what it wrote.

Each run uses a new folder under the shared work folder for its checkpoint and
outputs, processes everything available, and reads its sink back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import messages as MS
from postpulse.operators.sentiment import enrich_posts
from postpulse.plans import drift
from postpulse.plans.common import lexicon_model, table
from postpulse.schemas import POST_FIELDS
from postpulse.session import new_run_dir, use_utc
from postpulse.sources.tables import read_output, stream_path, stream_table
from postpulse.sources.topic import Topic, publish, read_published
from postpulse.streaming import consumer as C
from postpulse.streaming import jobs as J


SERIES_SCHEMA = "window_start timestamp, total bigint, positive bigint, negative bigint, neutral bigint"
REQUESTS_SCHEMA = "window_start timestamp, path string, method string, status_code int, requests bigint"


def _post_topic(base_dir: str) -> Topic:
    return Topic(name="raw-posts", path=stream_path(base_dir, "post_messages"))


def _consume(spark: SparkSession, base_dir: str, parts: tuple[str, ...] = C.PARTS, processed: Topic | None = None,
             baseline: DataFrame | None = None) -> C.ConsumerOutputs:
    """Run the consumer over the landed topic, keeping the side outputs ``parts``."""
    use_utc(spark)
    outputs = C.ConsumerOutputs(new_run_dir(spark, "consumer"))
    C.run_consumer(spark, _post_topic(base_dir), lexicon_model(spark, base_dir), outputs, processed, parts=parts,
                   baseline=baseline)
    return outputs


def read_post_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    run = new_run_dir(spark, "topic-capture")
    J.capture_stream(stream_table(spark, base_dir, "post_messages"), f"{run}/messages", f"{run}/checkpoint")
    return spark.read.schema(table(spark, base_dir, "post_messages").schema).parquet(f"{run}/messages")


def consume_post_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    outputs = _consume(spark, base_dir)
    return C.read_history(spark, outputs).select(*C.ENRICHED_COLUMNS)


def write_history(spark: SparkSession, base_dir: str) -> DataFrame:
    outputs = _consume(spark, base_dir, ("history",))
    return C.read_history(spark, outputs).select(*[c for c in C.ENRICHED_COLUMNS if c not in ("partition", "offset")])


def upsert_post_cache(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest message of every post as a cache record, live or expired."""
    outputs = _consume(spark, base_dir, ("cache",))
    return C.read_cache(spark, outputs, with_expired=True).select("id", "partition", "offset", "title", "author", "score",
                                               "num_comments", "post_type", "created_at", "written_at", "expires_at")


def drift_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    outputs = _consume(spark, base_dir, ("drift",))
    return C.read_drift(spark, outputs).select("batch_id", "drift_share", "dataset_drift", "details")


def drift_against_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The drift report of every batch of the topic against the first days of the post history."""
    outputs = _consume(spark, base_dir, ("drift",), baseline=drift.baseline_profile(spark, base_dir))
    return C.read_drift(spark, outputs).select("batch_id", "drift_share", "dataset_drift", "details")


def drift_gauges(spark: SparkSession, base_dir: str) -> DataFrame:
    reports = drift_monitor(spark, base_dir)
    last = reports.agg(F.max_by(F.struct("drift_share", "details"), F.col("batch_id")).alias("r")).where(
        F.col("r").isNotNull())
    share = last.select(F.lit("data_drift_score").alias("gauge"), F.lit(None).cast("string").alias("feature"),
                        F.col("r.drift_share").alias("value"))
    flags = last.select(F.explode("r.details").alias("feature", "d")).select(
        F.lit("feature_drift_detected").alias("gauge"), "feature",
        F.col("d.drifted").cast("double").alias("value"))
    return share.unionByName(flags)


def publish_scored_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    processed = Topic(name="processed-posts", path=new_run_dir(spark, "processed-topic"))
    _consume(spark, base_dir, (), processed)
    return read_published(spark, processed).select("key", "value")


def sentiment_over_time_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    run = new_run_dir(spark, "sentiment-series")
    model = lexicon_model(spark, base_dir)
    decoded = MS.conform_posts(MS.decode_messages(stream_table(spark, base_dir, "post_messages")))
    scored = enrich_posts(decoded, model)
    J.run_sentiment_series(scored, f"{run}/series", f"{run}/checkpoint")
    return J.latest_per_key(spark, f"{run}/series", ["window_start"], SERIES_SCHEMA).select(
        "window_start", "total", "positive", "negative", "neutral")


def request_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    run = new_run_dir(spark, "request-counts")
    J.count_landed_requests(table(spark, base_dir, "http_log"), f"{run}/counts", f"{run}/checkpoint")
    return read_output(spark, f"{run}/counts", REQUESTS_SCHEMA).drop("epoch")


def dedup_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    run = new_run_dir(spark, "dedup-posts")
    J.dedup_landed(table(spark, base_dir, "item_fetches"), f"{run}/posts", f"{run}/checkpoint")
    return read_output(spark, f"{run}/posts", J.DEDUP_SCHEMA).select("fetch_id", *POST_FIELDS)


def encode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return MS.encode_messages(dedup_posts(spark, base_dir), keep=["fetch_id"])


def write_post_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    topic = Topic(name="raw-posts", path=new_run_dir(spark, "post-topic"))
    publish(encode_messages(spark, base_dir).select("key", "value"), topic)
    return read_published(spark, topic)
