"""The operators applied to whole corpus tables: (spark, base_dir) -> DataFrame.

``base_dir`` holds documents, labels, embeddings and benchmark as Parquet tables.
Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.decontaminate import find_leaks
from postpulse.llm.language import fit_centroids, identify_languages
from postpulse.llm.licenses import scan_licenses
from postpulse.llm.line_runs import dedup_line_runs
from postpulse.llm.packing import pack_documents
from postpulse.llm.quality import fit_quality, score_quality
from postpulse.llm.shared import fold, prepare, read_table
from postpulse.llm.simhash import simhash_groups
from postpulse.llm.token_counts import count_tokens, read_vocabulary
from postpulse.llm.toxicity import fit_toxicity, score_toxicity
from postpulse.llm.vectors import similar_vectors


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out from fitting."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = read_table(spark, base_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model, threshold=0.3).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read_table(spark, base_dir, "documents"), read_vocabulary(tokenizer_file("piece_bpe_32k.model")))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, with up to 8 edits per 100 characters."""
    return find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of vectors with one label and a cosine of 0.93 or more."""
    return similar_vectors(read_table(spark, base_dir, "embeddings"), min_cosine=0.93)


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document, summed up per document."""
    found = scan_licenses(read_table(spark, base_dir, "documents"))
    words, base = F.col("places.word"), F.col("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("notices.label"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)))
        .alias("score"), "notices")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token sequences of at most 4096 ids."""
    definition = Path(tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    return pack_documents(read_table(spark, base_dir, "documents"), definition, capacity=4096, end_id=1)


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 differing bits."""
    return simhash_groups(read_table(spark, base_dir, "documents"), shingle_words=3, max_distance=2)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from fitting."""
    docs = read_table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_centroids(docs.select("doc_id", "text", "lang").where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without line runs of 50 words or more that repeat an earlier passage."""
    docs = read_table(spark, base_dir, "documents")
    return dedup_line_runs(docs, min_words=50).withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out from fitting."""
    prepare(spark)
    docs = read_table(spark, base_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = fit_quality(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return score_quality(docs, model, threshold=0.7).select("doc_id", held_out.alias("held_out"), "score", "predicted")
