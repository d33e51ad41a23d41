"""Drift plans over the post history: first three days as the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import drift as D
from postpulse.operators import history as H
from postpulse.operators.sentiment import enrich_posts
from postpulse.plans.common import BASELINE_END, lexicon_model, table
from postpulse.session import new_run_dir


def _setup(spark, base_dir):
    true_rows = H.dedup_history(table(spark, base_dir, "post_history"))
    scored = enrich_posts(true_rows, lexicon_model(spark, base_dir))
    times = true_rows.groupBy("batch_id").agg(F.min("written_at").alias("batch_time"))
    return scored, times


def drift_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    scored, times = _setup(spark, base_dir)
    return D.drift_profile(D.drift_samples(scored, times, BASELINE_END))


def baseline_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baseline rows of ``drift_profile``, for which only the baseline's posts are scored.

    A batch counts as first written, so the writes before ``BASELINE_END`` hold all of the baseline."""
    early = table(spark, base_dir, "post_history").where(F.col("written_at") < F.lit(BASELINE_END))
    scored = enrich_posts(H.dedup_history(early), lexicon_model(spark, base_dir))
    return D.drift_profile(D.drift_samples(scored.withColumn("batch_id", F.lit(D.BASELINE_ID).cast("bigint"))))


def _stored(rows: DataFrame) -> DataFrame:
    """A table written once, so that it is computed once however often it is read."""
    spark = rows.sparkSession
    path = new_run_dir(spark, "drift-profile")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _tests(spark, base_dir, which=(), only_chosen=False, distance=False):
    return D.drift_tests(_stored(drift_profile(spark, base_dir)), which, only_chosen, distance, _stored)


def drift_ks(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.ks(_tests(spark, base_dir, ("ks",)))


def drift_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.chi_square(_tests(spark, base_dir, ("chi_square",)))


def drift_z_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.z_test(_tests(spark, base_dir, ("z",)))


def drift_wasserstein(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.wasserstein(_tests(spark, base_dir, distance=True))


def drift_jensen_shannon(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.jensen_shannon(_tests(spark, base_dir))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.feature_drift(_tests(spark, base_dir, ("ks", "chi_square", "z"), only_chosen=True, distance=True))


def dataset_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report per current batch, stored as a report table and a flat table."""
    scored, times = _setup(spark, base_dir)
    profile = _stored(D.drift_profile(D.drift_samples(scored, times, BASELINE_END)))
    out = new_run_dir(spark, "drift-reports")
    # The flat table is written first and the report is built from it, so the
    # tests run once.
    D.feature_drift(D.drift_tests(profile, only_chosen=True, store=_stored)).write.parquet(f"{out}/by_feature")
    per_feature = spark.read.parquet(f"{out}/by_feature")
    current = times.where(F.col("batch_time") >= F.lit(BASELINE_END))
    D.dataset_drift(per_feature, current).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
