"""Small tables that a stream replaces as a whole, one state per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Snapshots:
    """The state of a stream after each epoch (micro-batch), in folders ``epoch=N``.

    An epoch starts from the newest state before it, so a replayed epoch starts from the
    same one and writes the same again.  Finding a state lists folder names and reads nothing.
    States written by this object are removed once two newer ones exist; those of
    earlier runs stay.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self._made: set[int] = set()

    def _folder(self, name: str = ""):
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def epochs(self) -> list[int]:
        """Epochs with a complete state, ascending."""
        files, folder = self._folder()
        if not files.exists(folder):
            return []
        names = [s.getPath().getName() for s in files.listStatus(folder)]
        return sorted(int(n[6:]) for n in names if n.startswith("epoch=") and
                      files.exists(self._folder(f"{n}/_SUCCESS")[1]))

    def read(self, before: int | None = None) -> DataFrame:
        """The newest state, or the newest one before an epoch; no rows if there is none."""
        known = [e for e in self.epochs() if before is None or e < before]
        if not known:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/epoch={known[-1]}")

    def write(self, state: DataFrame, epoch: int, partition_by: list[str] | None = None) -> None:
        (state.write.mode("overwrite").option("compression", "snappy").partitionBy(*partition_by or [])
         .parquet(f"{self.path}/epoch={epoch}"))
        self._made.add(epoch)
        newer = sorted(self._made)[-2:]
        for old in [e for e in self._made if e not in newer]:
            files, folder = self._folder(f"epoch={old}")
            files.delete(folder, True)
            self._made.discard(old)
