"""Plans over the post topic: decode, conform and batch the consumer's input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import batching as B
from postpulse.operators import messages as MS
from postpulse.plans.common import table
from postpulse.session import new_run_dir


def _messages(spark, base_dir):
    return table(spark, base_dir, "post_messages")


def decode_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages; invalid ones are written to a reject table with position and error."""
    good, bad = MS.split_messages(_messages(spark, base_dir))
    bad.write.option("compression", "snappy").parquet(new_run_dir(spark, "message-rejects"))
    return good


def decode_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return MS.decode_rejects(_messages(spark, base_dir))


def conform_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return MS.conform_posts(MS.decode_messages(_messages(spark, base_dir)))


def assign_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.assign_batches(MS.decode_messages(_messages(spark, base_dir)))


def assign_batches_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    return B.assign_batches_arrival(MS.decode_messages(_messages(spark, base_dir)))
