"""The message topic: Kafka when a broker is configured, otherwise a folder of
Parquet files with the broker's columns (key, value, topic, partition, offset,
timestamp, timestampType)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.schemas import POST_MESSAGES
from postpulse.sources.sinks import path_exists
from postpulse.sources.tables import FILES_PER_TRIGGER

DEFAULT_PARTITIONS = 12
# Most messages that one micro-batch takes from a broker; later ones take the rest.
OFFSETS_PER_TRIGGER = 2_000_000


@dataclass(frozen=True)
class Topic:
    """Where a topic lives.  ``bootstrap_servers`` selects Kafka; else ``path``."""

    name: str
    path: str | None = None
    bootstrap_servers: str | None = None
    partitions: int = DEFAULT_PARTITIONS

    @property
    def is_kafka(self) -> bool:
        return bool(self.bootstrap_servers)


def read_stream(spark: SparkSession, topic: Topic, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe from the earliest offset of every partition."""
    if topic.is_kafka:
        return (spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", topic.bootstrap_servers)
                .option("subscribe", topic.name)
                .option("startingOffsets", "earliest")
                .option("failOnDataLoss", "true")
                .option("maxOffsetsPerTrigger", str(OFFSETS_PER_TRIGGER))
                .load())
    return (spark.readStream.schema(POST_MESSAGES)
            .option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_TRIGGER))
            .parquet(topic.path))


def keyed_partition(key_col: str = "key", partitions: int = DEFAULT_PARTITIONS):
    """Equal keys always map to the same partition (null keys to partition 0)."""
    return F.when(F.col(key_col).isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(F.col(key_col)), F.lit(partitions))).cast("int")


def publish(messages: DataFrame, topic: Topic, replace: str | None = None) -> None:
    """Write (key, value) messages with acknowledgement from all replicas.

    Without a broker the messages are appended as Parquet with the broker's columns; a
    ``timestamp`` that they bring is kept.
    Offsets grow within a partition, over appends too, and can have gaps.  ``replace``
    names a column whose values are rewritten as a unit (so a replayed batch replaces
    its own messages)."""
    if topic.is_kafka:
        (messages.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", topic.bootstrap_servers)
         .option("kafka.acks", "all").option("kafka.enable.idempotence", "true")
         .option("topic", topic.name).save())
        return
    spark, next_offset = messages.sparkSession, 0
    if path_exists(spark, topic.path):
        written = spark.read.schema(POST_MESSAGES).parquet(topic.path)
        if replace in written.columns:
            written = written.join(messages.select(replace).distinct(), replace, "left_anti")
        last = written.agg(F.max("offset")).first()[0]
        next_offset = 0 if last is None else last + 1
    out = messages.withColumns({
        "topic": F.lit(topic.name), "partition": keyed_partition("key", topic.partitions),
        "offset": F.lit(next_offset) + F.monotonically_increasing_id(),
        "timestamp": F.col("timestamp") if "timestamp" in messages.columns else F.current_timestamp(),
        "timestampType": F.lit(0)})
    writer = out.write.option("compression", "snappy").option("maxRecordsPerFile", OFFSETS_PER_TRIGGER // FILES_PER_TRIGGER)
    if replace:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(replace).parquet(topic.path)
    else:
        writer.mode("append").parquet(topic.path)


def read_published(spark: SparkSession, topic: Topic) -> DataFrame:
    """Messages written by ``publish`` without a broker: key, value and partition."""
    return spark.read.parquet(topic.path).select("key", "value", "partition")
