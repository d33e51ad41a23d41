"""The forecast of votes: better than no model on held-out posts, and blind to what came later."""

from pyspark.sql import functions as F

from conftest import data_dir
from postpulse.operators import forecast as FC
from postpulse.sources.tables import read_table


def test_forecast_beats_the_present_score_and_sees_nothing_later(spark):
    requests, history = (read_table(spark, data_dir("sf0.1"), n) for n in ("feature_requests", "post_history"))
    examples = FC.forecast_examples(requests, history).persist()
    model = FC.fit_forecast(examples)
    error = FC.forecast_error(FC.forecast_scores(examples, model)).first()
    assert error.held_out_examples >= 200 and error.error < error.error_without_model

    cut = F.lit("2025-06-15").cast("timestamp")
    early = requests.where(F.col("event_timestamp") <= cut)
    past = history.where((F.col("id") % FC.HELD_OUT_EVERY != 0) | (F.col("fetched_at") <= cut))
    now, then = ({r.request_id: r.predicted_score for r in FC.forecast_scores(
        FC.forecast_examples(early, h), model).where("held_out").collect()} for h in (history, past))
    assert now == then and now
    # What is known about held-out posts takes no part in the fitting.
    blind = FC.fit_forecast(examples.where(~F.col("held_out"))).stages[-1]
    assert max(abs(blind.coefficients.toArray() - model.stages[-1].coefficients.toArray())) < 1e-9
    examples.unpersist()


def test_without_examples_to_fit_the_present_score_is_the_forecast(spark):
    rows = spark.createDataFrame([(1, 5, True, 9, -2), (2, 10, True, 9, 4)],
                                 "request_id long, post_id long, held_out boolean, actual_score long, score long")
    assert FC.fit_forecast(rows) is None
    assert [round(r.predicted_score, 9) for r in FC.forecast_scores(rows, None).orderBy("request_id").collect()] == [0, 4]
