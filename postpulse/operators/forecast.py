"""Forecast how many votes a post will reach, from its features at one moment.

A linear model on logarithms: votes grow by factors, and by smaller ones the older a post is.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.features import feature_view, training_features
from postpulse.operators.history import LAST_WRITE

# Every n-th post id is held out of the fitting.
HELD_OUT_EVERY = 5
INPUTS = ["log_score", "log_comments", "log_age", "log_score_by_age", "log_comments_by_age", "log_delay", "is_self"]


def log_votes(votes: Column) -> Column:
    """ln(1 + votes), negative votes counting as none."""
    return F.log1p(F.greatest(votes, F.lit(0)).cast("double"))


def forecast_examples(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Each feature request whose post had been fetched in the 7 days before, with the model's
    inputs as known then and the post's last score.

    A hot post has many requests, but one row of last scores, so the join has one large side only."""
    hours = [(F.unix_seconds("event_timestamp") - F.unix_seconds(c)) / 3600 for c in ("created_at", "fetched_at")]
    known = training_features(requests, feature_view(history), "fetched_at",
                              columns=["score", "num_comments", "post_type", "created_at", "fetched_at"])
    last = history.groupBy(F.col("id").alias("post_id")).agg(F.max_by("score", F.struct(*LAST_WRITE)).alias("actual_score"))
    age, delay = (F.log1p(F.greatest(F.coalesce(h, F.lit(0.0)), F.lit(0.0))) for h in hours)
    votes, comments = log_votes(F.col("score")), log_votes(F.coalesce("num_comments", F.lit(0)))
    inputs = [votes, comments, age, votes * age, comments * age, delay, (F.col("post_type") == "self").cast("double")]
    return known.where(F.col("score").isNotNull()).join(last, "post_id").select(
        "request_id", "post_id", (F.col("post_id") % HELD_OUT_EVERY == 0).alias("held_out"), "actual_score", "score",
        *[F.coalesce(c, F.lit(0.0)).alias(name) for c, name in zip(inputs, INPUTS)])


def fit_forecast(examples: DataFrame, regularization: float = 1e-4) -> PipelineModel | None:
    """The model fitted on the posts that are not held out; None without such examples."""
    fitted = examples.where(~F.col("held_out")).withColumn("target", log_votes(F.col("actual_score")))
    if fitted.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=INPUTS, outputCol="inputs"),
        LinearRegression(featuresCol="inputs", labelCol="target", predictionCol="log_forecast", regParam=regularization,
                         solver="normal")]).fit(fitted)


def forecast_scores(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``predicted_score`` of every example, at least 0; without a model the score at that moment."""
    scored = examples.withColumn("log_forecast", log_votes(F.col("score"))) if model is None else model.transform(examples)
    return scored.withColumn("predicted_score", F.greatest(F.expm1("log_forecast"), F.lit(0.0)))


def forecast_error(scored: DataFrame) -> DataFrame:
    """One row: held-out examples, and the root mean square error of their logarithms, for the forecast
    and for taking the score at that moment instead."""
    actual = log_votes(F.col("actual_score"))
    errors = [F.sqrt(F.avg(F.pow(log_votes(F.col(c)) - actual, F.lit(2)))).alias(name)
              for c, name in (("predicted_score", "error"), ("score", "error_without_model"))]
    return scored.where("held_out").agg(F.count(F.lit(1)).alias("held_out_examples"), *errors)
