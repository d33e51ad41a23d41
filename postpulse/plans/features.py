"""Plans of the feature store: feature view, training and online features."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import features as FT
from postpulse.operators import forecast as FC
from postpulse.plans.common import DEFAULT_NOW, table
from postpulse.session import new_run_dir
from postpulse.sources.store import OnlineStore


def _view(spark, base_dir):
    return FT.feature_view(table(spark, base_dir, "post_history"))


def scan_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _view(spark, base_dir)


def get_training_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.training_features(table(spark, base_dir, "feature_requests"), _view(spark, base_dir))


def training_features_fetch_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.training_features(table(spark, base_dir, "feature_requests"), _view(spark, base_dir),
                                event_time="fetched_at")


def _online_columns(df: DataFrame) -> DataFrame:
    return df.select("post_id", *FT.FEATURES, "created_at", "fetched_at")


def materialize_online_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """One run at now on an empty store, read back from the store."""
    store = OnlineStore(spark, new_run_dir(spark, "online-store"))
    store.materialize(_view(spark, base_dir), DEFAULT_NOW)
    return _online_columns(store.read())


def get_online_features(spark: SparkSession, base_dir: str) -> DataFrame:
    store = OnlineStore(spark, new_run_dir(spark, "online-store"))
    store.materialize(_view(spark, base_dir), DEFAULT_NOW)
    return FT.online_features(table(spark, base_dir, "feature_requests"), store.read())


def materialize_features_runs(spark: SparkSession, base_dir: str, first_end=DEFAULT_NOW - timedelta(days=27),
                              last_end=DEFAULT_NOW) -> DataFrame:
    """Daily runs at each UTC midnight; each run sees only rows written by its end."""
    store = OnlineStore(spark, new_run_dir(spark, "online-store"))
    # Only rows written by the last run and created since the first run's start matter.
    view = (_view(spark, base_dir)
            .where((F.col("written_at") <= F.lit(last_end))
                   & (F.col("created_at") >= F.lit(first_end - FT.FEATURE_TTL))
                   & (F.col("created_at") <= F.lit(last_end)))
            .select("post_id", *FT.FEATURES, *FT.VERSION_ORDER).persist())
    try:
        end = first_end
        while end <= last_end:
            store.materialize(view.where(F.col("written_at") <= F.lit(end)), end)
            end += timedelta(days=1)
        return _online_columns(store.read())
    finally:
        view.unpersist()


def train_score_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecasts of the votes that each requested post will reach, held-out posts marked.

    The fitted model is stored for later use, and its parameters and held-out error are logged beside it."""
    folder = new_run_dir(spark, "score-forecast")
    examples = FC.forecast_examples(table(spark, base_dir, "feature_requests"), table(spark, base_dir, "post_history"))
    examples.write.parquet(f"{folder}/examples")
    examples = spark.read.schema(examples.schema).parquet(f"{folder}/examples")
    model = FC.fit_forecast(examples)
    scored = FC.forecast_scores(examples, model)
    log = FC.forecast_error(scored)
    if model is not None:
        model.write().save(f"{folder}/model")
        line = model.stages[-1]
        weights = zip(["intercept", *FC.INPUTS], [line.intercept, *map(float, line.coefficients)])
        log = log.withColumn("parameters", F.create_map(*[F.lit(x) for pair in weights for x in pair]))
    log.write.parquet(f"{folder}/log")
    return scored.select("request_id", "post_id", "held_out", "actual_score", "predicted_score")
