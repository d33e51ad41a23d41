"""Helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.session import new_run_dir, use_utc


# What a Python worker gets at once, whichever is reached first: a worker holds a
# whole batch, and some texts are very long.
TEXTS_AT_ONCE = 1_000
BYTES_AT_ONCE = 8 << 20


def prepare(spark: SparkSession) -> None:
    """Set the session's time zone, and batches small enough for long texts."""
    use_utc(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_AT_ONCE)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of the corpus (documents, embeddings, labels, ...)."""
    use_utc(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str, *partition_by: str) -> DataFrame:
    """``df`` written once to the shared folder, in folders by ``partition_by``, and read back.

    Later stages start from the files, so a lost executor costs no recomputation,
    and the rows are no longer tied to a partitioning: a join on a hot key can then
    be split by adaptive execution.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class GrowingTable:
    """A table in the shared folder that gains rows, each addition in a folder of its own."""

    def __init__(self, spark: SparkSession, name: str, schema: str):
        self.spark, self.schema, self.path, self.parts = spark, schema, new_run_dir(spark, name), []

    def add(self, rows: DataFrame) -> None:
        part = f"{self.path}/{len(self.parts)}"
        rows.write.parquet(part)
        self.parts.append(part)

    def read(self) -> DataFrame:
        if not self.parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*self.parts)


def fold(key: Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % folds


def draw_labelled(docs: DataFrame, labels: DataFrame, label: str, sample_docs: int,
                  seed: int) -> tuple[DataFrame, dict[int, float]]:
    """A sample of labelled documents, and the share of each label's documents drawn for it.

    ``labels`` (doc_id and a 0/1 column ``label``) alone decides: of each label, the
    ``sample_docs`` / 2 ids that come first by a hash.  Only these ids travel to ``docs``,
    so texts outside the sample are never moved.  Returns (doc_id, text, ``label``), written
    once; null texts are empty, and a doc_id counts once however often it is repeated.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col(label).cast("int")).alias(label))
    order = [F.xxhash64(F.col("doc_id"), F.lit(seed)), F.col("doc_id")]
    sizes = {r[label]: r["count"] for r in known.groupBy(label).count().collect()}
    drawn = [known.where(F.col(label) == value).orderBy(*order).limit(sample_docs // 2) for value in (0, 1)]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = (texts.join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
              .groupBy("doc_id").agg(F.min("text").alias("text"), F.first(label).alias(label)))
    return staged(sample, "labelled-sample"), {v: min(1.0, sample_docs / 2 / n) for v, n in sizes.items()}
