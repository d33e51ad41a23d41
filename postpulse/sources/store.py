"""A versioned online feature store on Parquet.

Every materialization run writes a complete new snapshot folder and then
records the run (version, end time) as a marker file.  Readers take the newest
version that has a marker, so a run never overwrites the snapshot being read,
and a run that fails before its marker leaves no visible trace.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postpulse.operators.features import FEATURE_TTL, VERSION_ORDER, newest_in_interval, newest_per_post

SNAPSHOT = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()), T.StructField("author", T.StringType()),
    T.StructField("post_type", T.StringType()), T.StructField("created_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("written_at", T.TimestampType())])


class OnlineStore:
    """Snapshots under ``v=NNNNNN/``; each finished run leaves a small marker
    file ``_runs/NNNNNN`` holding its end time (ISO-8601, UTC)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._last: tuple[int, datetime] | None = None

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _record_run(self, version: int, end: datetime) -> None:
        fs, hpath = self._fs(f"{self.path}/_runs/{version:06d}")
        stream = fs.create(hpath, True)
        try:
            stream.write(bytearray(end.astimezone(timezone.utc).isoformat().encode("utf-8")))
        finally:
            stream.close()

    def last_run(self) -> tuple[int, datetime] | None:
        """The newest recorded run (version, end time), read once and then tracked."""
        if self._last is None:
            fs, hpath = self._fs(f"{self.path}/_runs")
            if fs.exists(hpath):
                names = sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.getPath().getName().isdigit())
                if names:
                    fs2, marker = self._fs(f"{self.path}/_runs/{names[-1]}")
                    stream = fs2.open(marker)
                    try:
                        reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                            self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
                        text = reader.readLine()
                    finally:
                        stream.close()
                    self._last = (int(names[-1]), datetime.fromisoformat(text))
        return self._last

    def read(self) -> DataFrame:
        last = self.last_run()
        if last is None:
            raise FileNotFoundError(f"no materialized snapshot in {self.path}")
        return self.spark.read.schema(SNAPSHOT).parquet(f"{self.path}/v={last[0]:06d}")

    def materialize(self, features: DataFrame, end: datetime) -> int:
        """Upsert the newest rows with event time since the previous run's end
        (the first run starts at ``end - TTL``); a stored row is replaced only by
        a newer version.  Returns the new version number."""
        last = self.last_run()
        if last is None:
            merged = newest_in_interval(features, end - FEATURE_TTL, end, include_start=True)
            version = 1
        else:
            fresh = newest_in_interval(features, last[1], end, include_start=False)
            merged = newest_per_post(self.read().unionByName(fresh))
            version = last[0] + 1
        merged.write.mode("overwrite").parquet(f"{self.path}/v={version:06d}")
        self._record_run(version, end)
        self._last = (version, end)
        return version


__all__ = ["OnlineStore", "VERSION_ORDER"]
