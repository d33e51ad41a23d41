"""Inputs shared by the plans."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators.sentiment import LexiconModel
from postpulse.session import use_utc
from postpulse.sources.tables import read_table

# Evaluation time of the landed tables: the end of their 28-day span.
DEFAULT_NOW = datetime(2025, 6, 29, tzinfo=timezone.utc)
# Batches written before this instant form the drift baseline (the first three days).
BASELINE_END = datetime(2025, 6, 4, tzinfo=timezone.utc)
MODEL_NAME = "lexicon"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, name)


def lexicon_model(spark: SparkSession, base_dir: str) -> LexiconModel:
    return LexiconModel.from_table(table(spark, base_dir, "lexicon"))
