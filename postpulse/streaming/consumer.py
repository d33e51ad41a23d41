"""The consumer job: read the post topic, validate, type, score, batch and write.

One ``foreachBatch`` handler does, for each micro-batch of the stream (an epoch):

* quarantine invalid messages with their position and error;
* type the valid ones, derive post_type and score sentiment;
* merge them with the stored posts of the 5-second windows they fall in, and number
  the batches of these windows afresh, so batches do not depend on how the stream
  was cut;
* write these batches to the history under the UTC date of each post's first write;
* merge the newest message per post into the cache and drop records after 24 hours;
* write metrics and stats of these batches;
* check them for drift against the first batch, or against a supplied baseline.

An epoch works from small states (see ``Snapshots``): the posts of windows that are
still open, the writes of the last day, the live cache and the baseline.  Only messages for
older windows make it look into the history, so its work does not grow with that.

Outputs are logs partitioned by epoch: a batch's rows are those of the last epoch that
wrote it.  An epoch reads only earlier ones and replaces its own output, so a replayed
epoch gives the same result and nothing is lost or written twice.  Empty epochs write
nothing.  ``compact_history`` leaves each message once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.timefmt import iso_utc_micros, space_iso_utc
from postpulse.operators import drift as D
from postpulse.operators import metrics as M
from postpulse.operators.batching import WINDOW_SECONDS, batch_ids
from postpulse.operators.history import CACHE_TTL_SECONDS, half_even_mean, live_posts_at
from postpulse.operators.messages import conform_posts, encode_messages, validate_messages
from postpulse.operators.sentiment import LexiconModel, enrich_posts
from postpulse.schemas import POST_FIELDS
from postpulse.sources import sinks
from postpulse.sources.snapshots import Snapshots
from postpulse.sources.tables import read_output
from postpulse.sources.topic import Topic, publish, read_stream

ENRICHED_COLUMNS = ["partition", "offset", *POST_FIELDS, "post_type", "sentiment_label", "sentiment_score",
                    "batch_id"]
# Windows this much older than the newest message are closed: their posts leave the open state.
OPEN_SECONDS = 3_600
# The side outputs that a consumer can keep.
PARTS = ("history", "cache", "metrics", "drift")


@dataclass(frozen=True)
class ConsumerOutputs:
    """Folders of the consumer's tables under one root."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name in ("rejects", "history", "compacted", "open", "recent", "cache", "expired", "metrics", "stats",
                    "drift", "profiles", "baseline", "epochs", "checkpoint"):
            return f"{self.root}/{name}"
        raise AttributeError(name)


def enrich_messages(messages: DataFrame, model: LexiconModel) -> tuple[DataFrame, DataFrame]:
    """(typed and scored posts, rejects) of a set of topic messages."""
    return enrich_checked(validate_messages(messages), model)


def enrich_checked(checked: DataFrame, model: LexiconModel) -> tuple[DataFrame, DataFrame]:
    """(typed and scored posts, rejects) of validated messages.

    Both outputs read ``checked``: persist it to validate once.  Typing and scoring are narrow
    column expressions."""
    rejects = checked.where(F.col("error").isNotNull()).select("partition", "offset", "timestamp", "error")
    good = checked.where(F.col("error").isNull()).select(
        "partition", "offset", "timestamp", *[F.col(f"post.{f}").alias(f) for f in POST_FIELDS])
    return enrich_posts(conform_posts(good, keep=("timestamp",)), model), rejects


def cache_rows(enriched: DataFrame) -> DataFrame:
    """The newest delivered message per post as a cache record (last write wins)."""
    order = F.struct("timestamp", "partition", "offset")
    latest = enriched.groupBy("id").agg(F.max_by(F.struct(*enriched.columns), order).alias("r")).select("r.*")
    return latest.select(
        "id", "partition", "offset", F.coalesce("title", F.lit("")).alias("title"), "author",
        F.col("score").cast("string").alias("score"), F.col("num_comments").cast("string").alias("num_comments"),
        "post_type", space_iso_utc("created_at").alias("created_at"),
        F.col("timestamp").alias("written_at"),
        (F.col("timestamp") + F.make_dt_interval(secs=F.lit(CACHE_TTL_SECONDS))).alias("expires_at"))


CACHE_SCHEMA = ("id bigint, partition int, offset bigint, title string, author string, score string, "
                "num_comments string, post_type string, created_at string, written_at timestamp, "
                "expires_at timestamp")


def newest_records(records: DataFrame) -> DataFrame:
    """Per id the record of the last delivered message."""
    order = F.struct("written_at", "partition", "offset")
    return records.groupBy("id").agg(F.max_by(F.struct(*records.columns), order).alias("r")).select("r.*")


def read_cache(spark: SparkSession, outputs: ConsumerOutputs, with_expired: bool = False) -> DataFrame:
    """The records that are alive at the newest message; ``with_expired`` adds those that were before."""
    live = Snapshots(spark, outputs.cache, CACHE_SCHEMA).read()
    if not with_expired:
        return live
    gone = read_output(spark, outputs.expired, f"{CACHE_SCHEMA}, epoch bigint").drop("epoch")
    return newest_records(live.unionByName(gone))


DRIFT_SCHEMA = ("batch_id bigint, drift_share double, dataset_drift boolean, "
                "details map<string,struct<drifted:boolean,drift_score:double>>, epoch bigint")
BASELINE_SCHEMA = "batch_id bigint, feature string, value double, rows bigint"
PROFILE_SCHEMA = f"{BASELINE_SCHEMA}, epoch bigint"


def newest_batches(log: DataFrame) -> DataFrame:
    """The rows of each batch in a log as the last epoch wrote it."""
    last = log.groupBy("batch_id").agg(F.max("epoch").alias("epoch"))
    return log.join(last, ["batch_id", "epoch"], "left_semi")


def read_drift(spark: SparkSession, outputs: ConsumerOutputs) -> DataFrame:
    """The drift report of every batch, except that of a first batch that is the baseline."""
    first = Snapshots(spark, outputs.baseline, BASELINE_SCHEMA).read().agg(F.min("batch_id")).first()[0]
    return newest_batches(read_output(spark, outputs.drift, DRIFT_SCHEMA)).where(F.col("batch_id") > F.lit(first))


class Consumer:
    """``foreachBatch`` handler of the consumer job.

    ``parts`` are the side outputs to keep.  ``baseline`` is a drift profile (feature, value, rows) to
    compare all batches with; it is stored once, and a restart goes on with the stored one.
    """

    def __init__(self, spark: SparkSession, model: LexiconModel, outputs: ConsumerOutputs,
                 processed: Topic | None = None, clock=lambda: datetime.now(timezone.utc),
                 parts: tuple[str, ...] = PARTS, baseline: DataFrame | None = None):
        self.spark, self.model, self.outputs, self.processed, self.clock = spark, model, outputs, processed, clock
        self.parts = parts
        self.open = Snapshots(spark, outputs.open, OPEN_SCHEMA)
        self.recent = Snapshots(spark, outputs.recent, "id bigint, written_at timestamp")
        self.cache = Snapshots(spark, outputs.cache, CACHE_SCHEMA)
        self.baseline = Snapshots(spark, outputs.baseline, BASELINE_SCHEMA)
        if baseline is not None and not self.baseline.epochs():
            self.baseline.write(baseline.select(F.lit(D.BASELINE_ID).cast("bigint").alias("batch_id"), "feature", "value",
                                                "rows").coalesce(1), -1)

    def __call__(self, messages: DataFrame, epoch: int) -> None:
        o, held = self.outputs, []
        tag = F.lit(epoch).cast("bigint")
        try:
            checked = validate_messages(messages).select("partition", "offset", "timestamp", "post", "error")
            held.append(checked.persist())
            posts, rejects = enrich_checked(checked, self.model)
            held.append(posts.persist())
            new = batch_ids(posts).agg(F.min("batch_id").alias("low"), F.max("batch_id").alias("high"),
                                       F.max("timestamp").alias("newest")).first()
            sinks.write_replacing(rejects.withColumn("epoch", tag), o.rejects, ["epoch"])
            if new["newest"] is None:
                return
            written_at = sinks.first_write_time(self.spark, o.epochs, epoch, self.clock())
            if {"history", "metrics", "drift"} & set(self.parts):
                opened = self.open.read(before=epoch).persist()
                held.append(opened)
                seen = opened.agg(F.max("timestamp").alias("newest"), F.max("open_from").alias("open_from")).first()
                newest = max(t for t in (new["newest"], seen["newest"]) if t is not None)
                late = seen["open_from"] is not None and new["low"] < seen["open_from"]
                stored = read_history(self.spark, o, before=epoch) if late else opened
                batches = self._renumbered(posts.withColumn("written_at", F.lit(written_at).cast("timestamp")), stored,
                                           new["low"], new["high"]).withColumn("epoch", tag).persist()
                held.append(batches)
                sinks.write_partitioned(batches.select(*HISTORY_COLUMNS, "epoch"), o.history, "written_at", batch="epoch")
                self._keep_open(opened, batches, newest, epoch)
                if "metrics" in self.parts:
                    self._metrics(posts, batches, stored if late else None, written_at, newest, epoch)
                if "drift" in self.parts:
                    self._drift(batches, epoch)
            if "cache" in self.parts:
                self._merge_cache(posts, epoch)
            if self.processed is not None:
                extra = [F.col("post_type"), F.col("sentiment_label"), F.col("sentiment_score")]
                publish(encode_messages(posts.withColumn("epoch", tag), keep=["epoch"], extra=extra),
                        self.processed, replace="epoch")
        finally:
            for df in held:
                df.unpersist()

    def _renumbered(self, posts: DataFrame, stored: DataFrame, low: int, high: int) -> DataFrame:
        """New posts and the stored ones of the same windows, with their batch ids."""
        window = F.floor(F.col("batch_id") / 1000)
        touched = batch_ids(posts).select(window.alias("window")).distinct()
        earlier = (stored.where(F.col("batch_id").between(low - 1000, high + 1000)).withColumn("window", window)
                   .join(touched, "window", "left_semi"))
        columns = [c for c in HISTORY_COLUMNS if c != "batch_id"]
        return batch_ids(earlier.select(*columns).unionByName(posts.select(*columns)))

    def _keep_open(self, opened: DataFrame, batches: DataFrame, newest: datetime, epoch: int) -> None:
        """Store the posts of windows that later messages are still likely to join."""
        first = F.floor(F.unix_seconds(F.lit(newest)) / WINDOW_SECONDS) - OPEN_SECONDS // WINDOW_SECONDS
        replaced = batches.select("batch_id").distinct()
        rows = (opened.join(replaced, "batch_id", "left_anti").select(*HISTORY_COLUMNS)
                .unionByName(batches.select(*HISTORY_COLUMNS)).withColumn("open_from", first * 1000))
        self.open.write(rows.where(F.col("batch_id") >= F.col("open_from")), epoch)

    def _merge_cache(self, posts: DataFrame, epoch: int) -> None:
        """Merge the newest message per post into the cache; what 24 hours have passed over moves to the expired log."""
        merged = newest_records(self.cache.read(before=epoch).unionByName(cache_rows(posts))).persist()
        try:
            now = F.lit(merged.agg(F.max("written_at")).first()[0])
            self.cache.write(merged.where(F.col("expires_at") > now), epoch)
            sinks.write_replacing(merged.where(F.col("expires_at") <= now).withColumn("epoch", F.lit(epoch).cast("bigint")),
                                  self.outputs.expired, ["epoch"])
        finally:
            merged.unpersist()

    def _metrics(self, posts: DataFrame, batches: DataFrame, late: DataFrame | None, written_at: datetime,
                 newest: datetime, epoch: int) -> None:
        """Metrics and stats of the epoch's batches.  Posts alive at a batch follow from the first and last
        write per post and hour of the last day; ``late`` batches get them from the history."""
        o, tag = self.outputs, F.lit(epoch).cast("bigint")
        times = batches.groupBy("batch_id").agg(F.lit(written_at).alias("batch_time"))
        sinks.write_replacing(M.metric_log(batches, times, self.model.name).withColumn("epoch", tag), o.metrics, ["epoch"])
        per_batch = batches.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("last_batch_size"), F.sum(F.col("score").cast("decimal(38,0)")).alias("__s"),
            F.max("timestamp").alias("__event_time"))
        writes = posts.select("id", F.col("timestamp").alias("written_at"))
        known = self.recent.read(before=epoch).unionByName(writes)
        day = F.make_dt_interval(secs=F.lit(CACHE_TTL_SECONDS + OPEN_SECONDS + WINDOW_SECONDS))
        hourly = known.where(F.col("written_at") > F.lit(newest) - day).groupBy("id", F.date_trunc("hour", "written_at"))
        self.recent.write(hourly.agg(F.min("written_at").alias("a"), F.max("written_at").alias("b"))
                          .select("id", F.explode(F.array_distinct(F.array("a", "b"))).alias("written_at")), epoch)
        if late is not None:
            known = late.select("id", F.col("timestamp").alias("written_at")).unionByName(writes)
        live = live_posts_at(known, per_batch, "__event_time", "total_posts_cached")
        stats = live.select("batch_id", "last_batch_size", iso_utc_micros(F.lit(written_at)).alias("last_batch_time"),
                            half_even_mean("__s", "last_batch_size").alias("avg_score"), "total_posts_cached")
        sinks.write_replacing(stats.withColumn("epoch", tag), o.stats, ["epoch"])

    def _drift(self, batches: DataFrame, epoch: int) -> None:
        """Compare the batches with the baseline, from their value counts.

        Without a supplied one the baseline is the smallest batch id.  Should it gain rows, or
        an earlier batch arrive, all batches are compared again from the stored counts."""
        o, tag = self.outputs, F.lit(epoch).cast("bigint")
        held = []

        def kept(df: DataFrame) -> DataFrame:
            held.append(df.persist())
            return df

        fresh = kept(D.drift_profile(D.drift_samples(batches)))
        baseline = self.baseline.read(before=epoch)
        try:
            sinks.write_replacing(fresh.withColumn("epoch", tag), o.profiles, ["epoch"])
            known, new = (p.agg(F.min("batch_id")).first()[0] for p in (baseline, fresh))
            current = fresh
            if known is None and new is None:
                return
            if new is not None and (known is None or new <= known):
                if known is not None:
                    stored = read_output(self.spark, o.profiles, PROFILE_SCHEMA).where(F.col("epoch") < epoch)
                    current = fresh.unionByName(newest_batches(stored).drop("epoch").join(
                        fresh.select("batch_id").distinct(), "batch_id", "left_anti"))
                self.baseline.write(fresh.where(F.col("batch_id") == new).select("batch_id", "feature", "value", "rows")
                                    .coalesce(1), epoch)
                baseline, known = self.baseline.read(before=epoch + 1), new
            current = current.where(F.col("batch_id") > known)
            supplied = known == D.BASELINE_ID
            profile = kept(current.unionByName(baseline.withColumn("batch_id", F.lit(D.BASELINE_ID).cast("bigint"))))
            compared = (batches if current is fresh else current).select("batch_id").where(F.col("batch_id") > known)
            tests = D.drift_tests(profile, only_chosen=True, distance=supplied, store=kept)
            report = D.dataset_drift(D.feature_drift(tests), compared.distinct())
            sinks.write_replacing(report.withColumn("epoch", tag), o.drift, ["epoch"])
        finally:
            for df in held:
                df.unpersist()


def run_consumer(spark: SparkSession, topic: Topic, model: LexiconModel, outputs: ConsumerOutputs,
                 processed: Topic | None = None, available_now: bool = True,
                 max_files_per_trigger: int | None = None, processing_time: str = "5 seconds",
                 parts: tuple[str, ...] = PARTS, baseline: DataFrame | None = None):
    """Start (or resume from the checkpoint) the consumer; with ``available_now``
    process everything available and return when done."""
    stream = read_stream(spark, topic, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(
        Consumer(spark, model, outputs, processed, parts=parts, baseline=baseline))
              .option("checkpointLocation", outputs.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


HISTORY_SCHEMA = ("partition int, offset bigint, timestamp timestamp, id bigint, title string, text string, url string, "
                  "author string, score bigint, num_comments bigint, created_at timestamp, fetched_at timestamp, "
                  "post_type string, sentiment_label string, sentiment_score double, written_at timestamp, "
                  "batch_id bigint, year string, month string, day string, epoch bigint")
HISTORY_COLUMNS = [field.split()[0] for field in HISTORY_SCHEMA.split(", ")][:17]
OPEN_SCHEMA = ", ".join(HISTORY_SCHEMA.split(", ")[:17]) + ", open_from bigint"
COMPACTED_SCHEMA = ", ".join(HISTORY_SCHEMA.split(", ")[:20])


def read_history(spark: SparkSession, outputs: ConsumerOutputs, before: int | None = None) -> DataFrame:
    """The written history, each batch as last written; ``before`` leaves out that epoch and later ones."""
    compacted = Snapshots(spark, outputs.compacted, COMPACTED_SCHEMA)
    base = max([e for e in compacted.epochs() if before is None or e <= before], default=-1)
    log = read_output(spark, outputs.history, HISTORY_SCHEMA).where(F.col("epoch") >= base)
    if base >= 0:
        log = log.unionByName(compacted.read(before=base + 1).withColumn("epoch", F.lit(-1).cast("bigint")))
    return newest_batches(log if before is None else log.where(F.col("epoch") < before))


def compact_history(spark: SparkSession, outputs: ConsumerOutputs) -> None:
    """Write the history anew under ``compacted``, each message once, by date of its first write.

    Readers then take it with the epochs written since.  A maintenance job for times when the
    consumer is stopped: older epochs stay in ``history`` for the operator to remove.
    """
    log = read_output(spark, outputs.history, HISTORY_SCHEMA)
    last = log.agg(F.max("epoch")).first()[0]
    if last is not None:
        Snapshots(spark, outputs.compacted, COMPACTED_SCHEMA).write(
            read_history(spark, outputs).drop("epoch"), last + 1, ["year", "month", "day"])
