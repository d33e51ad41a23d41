"""Parquet sinks that a replayed micro-batch can rewrite safely.

Every sink writes with dynamic partition overwrite, so writing a batch again
replaces exactly the folders of that batch and nothing else.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.timefmt import date_folders
from postpulse.session import shared_dir


def write_replacing(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Snappy Parquet with column statistics; the given partitions are replaced."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "snappy").option("parquet.enable.statistics", "true")
     .partitionBy(*partition_by).parquet(path))


def write_parquet(df: DataFrame, path: str, batch: str = "batch_id") -> None:
    """Append batches to a history keyed by ``batch``; a batch written again replaces itself."""
    write_replacing(df, path, [batch])


def with_date_folders(df: DataFrame, write_time: str) -> DataFrame:
    """Zero-padded year, month and day of the UTC write time."""
    return df.withColumns(date_folders(write_time))


def write_partitioned(df: DataFrame, path: str, write_time: str, batch: str = "batch_id") -> None:
    """History under year=/month=/day= of each batch's first write time, then the batch.

    ``path`` can be any Hadoop file-system URI (file:, hdfs:, s3a:, abfss:, gs:)."""
    write_replacing(with_date_folders(df, write_time), path, ["year", "month", "day", batch])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


_FIRST_WRITE = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("written_at", T.TimestampType())])


def first_write_time(spark: SparkSession, path: str, epoch: int, now: datetime) -> datetime:
    """The write time recorded by the first attempt of a micro-batch; a retry reuses it,
    so a replay after midnight lands in the first attempt's date folders."""
    folder = f"{path}/epoch={epoch}"
    if path_exists(spark, folder):
        rows = spark.read.schema(T.StructType([_FIRST_WRITE.fields[1]])).parquet(folder).collect()
        if rows:
            return rows[0]["written_at"]
    spark.createDataFrame([(now,)], T.StructType([_FIRST_WRITE.fields[1]])).coalesce(1).write.mode(
        "overwrite").parquet(folder)
    return now


def write_history_days(batches: DataFrame, path: str, write_time: str = "written_at",
                       batch: str = "batch_id") -> None:
    """Write batches under year=/month=/day= of the UTC time at which each was first written.

    A batch written again replaces its earlier copy, in the folder of its first
    write.  ``path`` can be any Hadoop file-system URI."""
    merge_by_batch(with_date_folders(batches, write_time), path, ["year", "month", "day"], batch)


def _match(rows: DataFrame, others: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of them."""
    names = {k: f"__other_{k}" for k in keys}
    same = [F.col(k).eqNullSafe(F.col(other)) for k, other in names.items()]
    return rows.join(others.withColumnsRenamed(names), same, how).drop(*names.values())


def merge_by_batch(rows: DataFrame, path: str, partition_by: list[str], batch: str = "batch_id") -> None:
    """Add batches to a partitioned table; a batch that it has already is replaced.

    ``_first_writes`` beside the partitions holds one row per batch with its
    folder.  New batches are appended without reading the table.  Only the
    folders of batches written again are read and rewritten.  The folder of a
    batch is recorded before its rows are written, so a repeated attempt after
    a failure replaces what the first one left."""
    spark = rows.sparkSession
    shared_dir(spark)
    index = f"{path}/_first_writes"
    given = rows.groupBy(batch).agg(F.min(F.struct(*partition_by)).alias("folder")).select(batch, "folder.*")
    known = (spark.read.schema(given.schema).parquet(index) if path_exists(spark, index)
             else spark.createDataFrame([], given.schema))
    again = _match(known, given, [batch], "left_semi").checkpoint()
    new = _match(given, known, [batch], "left_anti").checkpoint()
    new.write.mode("append").parquet(index)
    undated = rows.drop(*partition_by)
    if not again.isEmpty():
        kept = _match(spark.read.schema(rows.schema).parquet(path), again.select(*partition_by).distinct(),
                      partition_by, "left_semi")
        kept = _match(kept, again, [batch], "left_anti")
        # Checkpointed, so that no folder is read while it is replaced.
        write_replacing(kept.unionByName(_match(undated, again, [batch], "inner")).checkpoint(), path, partition_by)
    (_match(undated, new, [batch], "inner").write.mode("append").option("compression", "snappy")
     .partitionBy(*partition_by).parquet(path))


def write_metric_log(log: DataFrame, path: str, batch: str = "batch_id", time: str = "logged_at") -> None:
    """Append per-batch metrics keyed by batch; a replayed batch replaces its rows."""
    merge_by_batch(log.withColumn("log_date", F.date_format(time, "yyyy-MM-dd")), path, ["log_date"], batch)
