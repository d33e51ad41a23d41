"""Read the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.schemas import TABLES
from postpulse.sources.sinks import path_exists


# Most files that one micro-batch takes in.
FILES_PER_TRIGGER = 64


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """The table's path as a pattern that only it matches: Spark streams a single file
    only from a pattern, and a folder from either."""
    return table_path(base_dir, f"{name[:-1]}[{name[-1]}]")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table, one file or a folder of files, read as a file stream: every
    file is an input, and a micro-batch takes a bounded number of them.

    Files come in order of their modification time, which need not be the order of the
    events in them.  A job that gives up on late events takes ``slices`` instead.
    """
    return (spark.readStream.schema(TABLES[name])
            .option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_TRIGGER))
            .parquet(stream_path(base_dir, name)))


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a job wrote to ``path`` so far; no rows when it has written nothing."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
