"""Plans over the request log and the prediction calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import history as H
from postpulse.operators import requests as R
from postpulse.operators import serving as S
from postpulse.plans.common import MODEL_NAME, lexicon_model, table
from postpulse.session import shared_dir


def _requests(spark, base_dir):
    return R.served_requests(table(spark, base_dir, "http_log"))


def request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.request_counts(_requests(spark, base_dir))


def latency_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.latency_histogram(_requests(spark, base_dir))


def latency_p95_from_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.p95_from_buckets(_requests(spark, base_dir))


def request_rate_p95(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.request_rate_p95(_requests(spark, base_dir))


def request_rate_p95_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.request_rate_p95_approx(_requests(spark, base_dir))


def serve_predict_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.serve_predict_calls(table(spark, base_dir, "predict_calls"), lexicon_model(spark, base_dir))


def prediction_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.prediction_counts(serve_predict_calls(spark, base_dir), MODEL_NAME)


def serve_post_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.serve_post_lookups(S.post_lookups(table(spark, base_dir, "http_log")),
                                table(spark, base_dir, "post_history"))


def serve_stats_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The as-of lookup reads the per-batch stats several times; they are one row
    per batch, so they are computed once and checkpointed to the shared folder."""
    shared_dir(spark)
    stats = H.batch_stats(table(spark, base_dir, "post_history")).checkpoint(eager=True)
    return S.serve_stats_requests(S.stats_requests(table(spark, base_dir, "http_log")), stats)
