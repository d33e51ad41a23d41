"""Streaming jobs besides the consumer: topic capture, producer-side dedup and
the streaming dashboard counters.

Aggregations run in update mode and each micro-batch's changed rows are written
to a table partitioned by epoch (replaced on replay); the current value of a
key is its row from the latest epoch.  So the final table never depends on how
the input was cut into micro-batches, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.ingest import accepted_of, check_items
from postpulse.operators.requests import METRICS_PATH, served_requests
from postpulse.operators.sentiment import LABELS
from postpulse.session import shared_dir
from postpulse.sources import sinks
from postpulse.sources.slices import ROWS_PER_SLICE, run_in_time_order
from postpulse.sources.tables import read_output

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state off the JVM heap, unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _run(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def capture_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Every message exactly once into Parquet (the file sink commits per epoch)."""
    return _run(stream.writeStream.format("parquet").option("path", path), checkpoint, available_now)


def _epoch_upsert(path: str):
    def write(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        sinks.write_replacing(batch.withColumn("epoch", F.lit(epoch).cast("bigint")), path, ["epoch"])
    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """Current rows of an epoch-partitioned update log: each key's row from its latest epoch."""
    log = read_output(spark, path, f"{schema}, epoch bigint")
    cols = [c for c in log.columns if c not in keys and c != "epoch"]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("epoch")).alias("r"))
            .select(*keys, *[F.col(f"r.{c}").alias(c) for c in cols]))


DEDUP_SCHEMA = ("fetch_id bigint, id bigint, title string, text string, url string, author string, score bigint, "
                "num_comments bigint, created_at timestamp, fetched_at timestamp, epoch bigint")


class FirstFetches:
    """``foreachBatch`` handler that emits each post id once, from its earliest accepted fetch.

    A post is held until the newest fetch seen is ``lateness_seconds`` later, since an
    earlier fetch can still arrive until then; it then goes to ``posts`` for good.  Both
    tables are partitioned by epoch and an epoch reads only earlier ones, so a replay
    gives the same rows.  Emitted ids are never forgotten.
    """

    def __init__(self, spark: SparkSession, posts: str, held: str, lateness_seconds: int = 600):
        self.spark, self.posts, self.held, self.lateness = spark, posts, held, lateness_seconds

    def _waiting(self, before: int | None = None) -> DataFrame:
        """Posts held by the last epoch and not emitted."""
        held = read_output(self.spark, self.held, DEDUP_SCHEMA)
        posts = read_output(self.spark, self.posts, DEDUP_SCHEMA)
        if before is not None:
            held, posts = held.where(F.col("epoch") < before), posts.where(F.col("epoch") < before)
        last = held.agg(F.max("epoch")).first()[0]
        return held.where(F.col("epoch") == F.lit(last)).join(posts.select("id"), "id", "left_anti").drop("epoch")

    def __call__(self, fetches: DataFrame, epoch: int) -> None:
        new = accepted_of(check_items(fetches))
        emitted = read_output(self.spark, self.posts, DEDUP_SCHEMA).where(F.col("epoch") < epoch)
        both = self._waiting(epoch).unionByName(new)
        first = (both.groupBy("id").agg(F.min_by(F.struct(*both.columns), F.struct("fetched_at", "fetch_id")).alias("r"))
                 .select("r.*").join(emitted.select("id"), "id", "left_anti").persist())
        newest = fetches.agg(F.max("fetched_at")).first()[0]
        seen = emitted.agg(F.max("fetched_at")).first()[0]
        newest = max(t for t in (newest, seen) if t is not None) if newest or seen else None
        due = F.coalesce(F.col("fetched_at") + F.make_dt_interval(secs=F.lit(self.lateness)) <= F.lit(newest), F.lit(False))
        tag = F.lit(epoch).cast("bigint")
        sinks.write_replacing(first.where(due).withColumn("epoch", tag), self.posts, ["epoch"])
        sinks.write_replacing(first.where(~due).withColumn("epoch", tag), self.held, ["epoch"])
        first.unpersist()

    def finish(self) -> None:
        """Emit what is still held, once no more input is expected."""
        last = read_output(self.spark, self.held, DEDUP_SCHEMA).agg(F.max("epoch").alias("epoch"))
        rest = self._waiting().crossJoin(F.broadcast(last)).checkpoint()
        rest.write.mode("append").partitionBy("epoch").parquet(self.posts)


def run_dedup(stream: DataFrame, path: str, checkpoint: str):
    """First fetches of a live stream, whose fetches come at most ten minutes late."""
    shared_dir(stream.sparkSession)
    return _run(stream.writeStream.foreachBatch(FirstFetches(stream.sparkSession, path, f"{checkpoint}-held")),
                checkpoint, available_now=False)


def dedup_landed(fetches: DataFrame, path: str, checkpoint: str, rows_per_slice: int = ROWS_PER_SLICE) -> None:
    """First fetches of a landed table, taken in the order of fetch times."""
    shared_dir(fetches.sparkSession)
    first = FirstFetches(fetches.sparkSession, path, f"{checkpoint}-held")
    if run_in_time_order(fetches, "fetched_at", first, checkpoint, rows_per_slice) is not None:
        first.finish()


def label_counts_by_hour(scored: DataFrame, time: str = "fetched_at") -> DataFrame:
    counts = [F.count_if(F.col("sentiment_label") == F.lit(lab)).cast("bigint").alias(lab.lower()) for lab in LABELS]
    return (scored.groupBy(F.window(time, "1 hour")["start"].alias("window_start"))
            .agg(F.count(F.lit(1)).alias("total"), *counts))


def run_sentiment_series(scored_stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Hourly label counts over a stream of scored posts; every row counts however late."""
    use_rocksdb_state(scored_stream.sparkSession)
    agg = label_counts_by_hour(scored_stream)
    return _run(agg.writeStream.outputMode("update").foreachBatch(_epoch_upsert(path)), checkpoint, available_now)


def request_counts_by_minute(log: DataFrame, lateness: str = "2 minutes") -> DataFrame:
    """Per UTC minute of request start: requests per path, method and status,
    each request_id once and the metrics endpoint left out.  State is bounded by
    the watermark on the request start time."""
    return _per_minute(log.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["request_id"])
                       .where(F.col("path") != F.lit(METRICS_PATH)))


def _per_minute(requests: DataFrame) -> DataFrame:
    return (requests.groupBy(F.window("ts", "1 minute")["start"].alias("window_start"), "path", "method",
                             "status_code").agg(F.count(F.lit(1)).alias("requests")))


def run_request_counts(log_stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    use_rocksdb_state(log_stream.sparkSession)
    agg = request_counts_by_minute(log_stream)
    return _run(agg.writeStream.outputMode("update").foreachBatch(_epoch_upsert(path)), checkpoint, available_now)


def count_landed_requests(log: DataFrame, path: str, checkpoint: str, rows_per_slice: int = ROWS_PER_SLICE) -> None:
    """The same counts for a landed log, taken in the order of request starts.

    A slice holds whole minutes, and repeated lines have one start.  So its counts are
    final, and no state outlives its micro-batch."""
    write = _epoch_upsert(path)
    run_in_time_order(log, "ts", lambda part, epoch: write(_per_minute(served_requests(part)), epoch), checkpoint,
                      rows_per_slice)
