"""Property tests with generated inputs."""

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from conftest import data_dir
from postpulse.operators import features as FT
from postpulse.operators import messages as MS
from postpulse.schemas import POST, POST_MESSAGES
from postpulse.sources.tables import read_table

UTC = timezone.utc
# Any Unicode text except lone surrogates, which UTF-8 cannot carry.
texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
moments = st.datetimes(min_value=datetime(1971, 1, 1), max_value=datetime(2090, 1, 1)).map(
    lambda d: d.replace(tzinfo=UTC))
posts = st.builds(
    lambda i, t, x, u, a, s, n, c, f: Row(id=i, title=t, text=x, url=u, author=a, score=s, num_comments=n,
                                          created_at=c, fetched_at=f),
    st.integers(-2**63, 2**63 - 1), texts, st.none() | texts, st.none() | texts, texts,
    st.integers(-2**63, 2**63 - 1), st.integers(0, 2**40), moments, moments)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(posts, min_size=1, max_size=25))
def test_encode_then_decode_is_identity(spark, rows):
    df = spark.createDataFrame(rows, POST).withColumn("__n", F.monotonically_increasing_id())
    enc = MS.encode_messages(df, keep=["__n"]).select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("__n").alias("offset"),
        F.lit(datetime(2024, 1, 1, tzinfo=UTC)).alias("timestamp"), F.lit(0).alias("timestampType"))
    decoded = MS.decode_messages(enc.select(*[f.name for f in POST_MESSAGES.fields]))
    back = sorted(tuple(r) for r in decoded.select(*POST.fieldNames()).collect())
    want = sorted(tuple(r) for r in df.select(*POST.fieldNames()).collect())
    assert back == want
    assert MS.decode_rejects(enc.select(*[f.name for f in POST_MESSAGES.fields])).count() == 0


def test_fetch_time_features_never_come_from_the_future(spark):
    base = data_dir("sf0.01")
    history = read_table(spark, base, "post_history")
    requests = read_table(spark, base, "feature_requests")
    view = FT.feature_view(history)
    out = FT.training_features(requests, view, event_time="fetched_at")
    assert out.count() == requests.count()
    # Every returned version was fetched at or before the entity time, within 7 days.
    joined = (out.where(F.col("score").isNotNull()).alias("o")
              .join(view.alias("v"), (F.col("o.post_id") == F.col("v.post_id"))
                    & (F.col("o.score") == F.col("v.score")) & (F.col("o.num_comments") == F.col("v.num_comments"))
                    & (F.col("v.fetched_at") <= F.col("o.event_timestamp"))
                    & (F.col("v.fetched_at") >= F.col("o.event_timestamp") - F.expr("INTERVAL 7 DAYS")), "left_semi"))
    assert joined.count() == out.where(F.col("score").isNotNull()).count()


def test_scoring_keeps_rows_and_ignores_partitioning(spark):
    from postpulse.operators.sentiment import LexiconModel, enrich_posts
    base = data_dir("sf0.01")
    history = read_table(spark, base, "post_history")
    model = LexiconModel.from_table(read_table(spark, base, "lexicon"))
    one = enrich_posts(history.coalesce(1), model)
    many = enrich_posts(history.repartition(13), model)
    cols = ["id", "batch_id", "written_at", "fetched_at", "sentiment_label", "sentiment_score"]
    assert one.count() == history.count()
    assert sorted(map(tuple, one.select(cols).collect())) == sorted(map(tuple, many.select(cols).collect()))
