"""From raw documents to packed training sequences, as a chain of stages.

Each stage takes (spark, docs, base_dir) and returns what the next one works on.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.decontaminate import drop_leaks
from postpulse.llm.language import fit_centroids, language_column
from postpulse.llm.line_runs import dedup_line_runs
from postpulse.llm.packing import pack_documents
from postpulse.llm.queries import tokenizer_file
from postpulse.llm.shared import prepare, read_table, staged
from postpulse.llm.simhash import simhash_groups


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose text is near some language."""
    prepare(spark)
    model = fit_centroids(docs.select("doc_id", "text", "lang"))
    return docs.where(~language_column(docs["text"], model)["rejected"])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document has."""
    prepare(spark)
    return dedup_line_runs(docs, min_words=50).withColumn("n_chars", F.length("text").cast("bigint"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest doc_id.

    Rows are told apart by a key of their own, so one row stays of several with the
    same doc_id.  Rows without doc_id are documents like any other and come last: one
    stays only if no row of its group has a doc_id.
    """
    prepare(spark)
    keyed = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), "_row")
    first = (simhash_groups(keyed.select(place.alias("doc_id"), "text"), shingle_words=3, max_distance=2)
             .where("doc_id = component_id").select("doc_id._row"))
    return keyed.join(first, "_row", "left_semi").drop("_row")


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    prepare(spark)
    return drop_leaks(docs, read_table(spark, base_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    prepare(spark)
    return pack_documents(docs, Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8"))


STAGES = [
    ("language", known_language),
    ("line dedup", without_repeated_lines),
    ("near-duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
