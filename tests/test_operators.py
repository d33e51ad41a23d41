"""Edge cases of the operators on small rows built here (odd rows included)."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from postpulse.operators import features as FT
from postpulse.operators import history as H
from postpulse.operators import messages as MS
from postpulse.operators import metrics as M
from postpulse.operators import requests as R
from postpulse.operators import serving as S
from postpulse.operators.sentiment import LexiconModel, enrich_posts
from postpulse.schemas import  POST, POST_HISTORY, POST_MESSAGES, PREDICT_CALLS

UTC = timezone.utc
T0 = datetime(2024, 1, 1, tzinfo=UTC)
MODEL = LexiconModel({"good": 2, "bad": -2, "not": -1})


def history_row(**kw):
    base = dict(id=1, title="good title", text=None, url=None, author="a", score=1, num_comments=0,
                created_at=T0, fetched_at=T0, batch_id=1, written_at=T0)
    base.update(kw)
    return Row(**{f.name: base[f.name] for f in POST_HISTORY.fields})


def test_input_text_prefers_body_and_blank_body_is_neutral(spark):
    rows = [history_row(id=1, text=None), history_row(id=2, text=""), history_row(id=3, text="   "),
            history_row(id=4, text="\t"), history_row(id=5, text=" "), history_row(id=6, text="​"),
            history_row(id=7, text="bad bad")]
    out = {r.id: r for r in enrich_posts(spark.createDataFrame(rows, POST_HISTORY), MODEL).collect()}
    assert (out[1].sentiment_label, out[1].sentiment_score) == ("POSITIVE", 0.7311)
    assert (out[2].sentiment_label, out[2].post_type) == ("POSITIVE", "link")
    for i in (3, 4, 5):
        assert (out[i].sentiment_label, out[i].sentiment_score, out[i].post_type) == ("NEUTRAL", 0.0, "self")
    # U+200B is not whitespace, so it reaches the model and has no known token.
    assert (out[6].sentiment_label, out[6].sentiment_score) == ("POSITIVE", 0.5)
    assert (out[7].sentiment_label, out[7].sentiment_score) == ("NEGATIVE", 0.8808)


def test_tokens_are_runs_of_a_to_z_and_capped_at_510(spark):
    text = "Good!bad " + "x " * 600 + "bad"
    df = spark.createDataFrame([(text,), ("GOOD-good not",), ("goodness",)], "t string")
    got = MODEL.add_scores(df, "t").collect()
    assert (got[0].sentiment_label, got[0].sentiment_score) == ("POSITIVE", 0.5)
    assert (got[1].sentiment_label, got[1].sentiment_score) == ("POSITIVE", 0.8176)  # z = (2 + 2 - 1) / 2
    assert got[2].sentiment_score == 0.5


def test_batch_metrics_include_neutral_zero(spark):
    rows = [Row(batch_id=1, sentiment_label="POSITIVE", sentiment_score=0.9, score=3),
            Row(batch_id=1, sentiment_label="NEUTRAL", sentiment_score=0.0, score=4)]
    out = M.batch_metrics(spark.createDataFrame(rows)).collect()[0]
    assert (out.batch_size, out.avg_confidence, out.min_confidence, out.avg_post_score) == (2, 0.45, 0.0, 3.5)


def test_half_even_average_score(spark):
    rows = [history_row(id=i, batch_id=7, score=s) for i, s in enumerate([0, 0, 0, 0, 0, 0, 0, 1], 1)]
    stats = H.batch_stats(spark.createDataFrame(rows, POST_HISTORY)).collect()[0]
    assert stats.avg_score == 0.12  # 0.125 rounds half to even


def test_cache_expiry_counts_from_last_write(spark):
    rows = [history_row(id=1, written_at=T0), history_row(id=1, written_at=T0 + timedelta(hours=20))]
    df = spark.createDataFrame(rows, POST_HISTORY)
    assert H.expire_posts(df, T0 + timedelta(hours=43)).count() == 1
    assert H.expire_posts(df, T0 + timedelta(hours=45)).count() == 0


def test_latest_posts_takes_last_write_even_with_lower_score(spark):
    rows = [history_row(id=1, score=10, written_at=T0), history_row(id=1, score=2, written_at=T0 + timedelta(1))]
    assert H.latest_posts(spark.createDataFrame(rows, POST_HISTORY)).collect()[0].score == 2


def test_dedup_history_drops_replays_and_exact_copies(spark):
    rows = [history_row(id=1, batch_id=5), history_row(id=1, batch_id=5),
            history_row(id=2, batch_id=5, written_at=T0 + timedelta(hours=3)),
            history_row(id=1, batch_id=6)]
    out = H.dedup_history(spark.createDataFrame(rows, POST_HISTORY)).collect()
    assert sorted((r.id, r.batch_id) for r in out) == [(1, 5), (1, 6)]


def test_cache_records_format_times_and_null_title(spark):
    rows = [history_row(title=None, created_at=datetime(2024, 3, 5, 1, 2, 3, 4500, tzinfo=UTC)),
            history_row(id=2, created_at=datetime(2024, 3, 5, 1, 2, 3, tzinfo=UTC))]
    out = sorted(H.cache_records(spark.createDataFrame(rows, POST_HISTORY)).collect(), key=lambda r: r.id)
    assert out[0].title == "" and out[0].created_at == "2024-03-05 01:02:03.004500+00:00"
    assert out[1].created_at == "2024-03-05 01:02:03+00:00"


def test_request_counts_skip_only_the_exact_metrics_path(spark):
    rows = [(1, T0, "GET", "/metrics", 200, 0.01), (2, T0, "GET", "/metrics/", 200, 0.01),
            (3, T0, "GET", "/stats", 200, 0.01), (3, T0, "GET", "/stats", 200, 0.01)]
    log = spark.createDataFrame(rows, "request_id long, ts timestamp, method string, path string, "
                                      "status_code int, duration_s double")
    got = {(r.path, r.requests) for r in R.request_counts(R.served_requests(log)).collect()}
    assert got == {("/metrics/", 1), ("/stats", 1)}


def test_latency_histogram_is_cumulative(spark):
    rows = [(i, T0, "GET", "/x", 200, d) for i, d in enumerate([0.001, 0.02, 0.3, 12.0])]
    log = spark.createDataFrame(rows, "request_id long, ts timestamp, method string, path string, "
                                      "status_code int, duration_s double")
    h = {r.le: r.bucket_count for r in R.latency_histogram(log).collect()}
    assert h["0.005"] == 1 and h["0.025"] == 2 and h["0.5"] == 3 and h["10.0"] == 3 and h["+Inf"] == 4
    p95 = R.p95_from_buckets(log).collect()[0]
    assert p95.p95 == 10.0  # rank 3.8 falls in the +Inf bucket


def test_predict_calls_validate_bodies(spark):
    texts_100 = [f"good {i}" for i in range(100)]
    rows = [(1, T0, "/predict", "", None), (2, T0, "/predict", None, None),
            (3, T0, "/batch_predict", None, []), (4, T0, "/batch_predict", None, texts_100),
            (5, T0, "/batch_predict", None, texts_100 + ["x"]), (6, T0, "/batch_predict", None, ["a", None]),
            (7, T0, "/batch_predict", None, None), (8, T0, "/batch_predict", None, [" ", "bad"])]
    calls = spark.createDataFrame(rows, PREDICT_CALLS)
    out = S.serve_predict_calls(calls, MODEL).collect()
    by = {}
    for r in out:
        by.setdefault(r.request_id, []).append(r)
    assert (by[1][0].sentiment_label, by[1][0].sentiment_score) == ("POSITIVE", 0.5)
    assert by[2][0].error == "invalid_body"
    assert 3 not in by
    assert [r.position for r in sorted(by[4], key=lambda r: r.position)] == list(range(100))
    assert [r.error for r in by[5]] == ["batch_too_large"]
    assert [r.error for r in by[6]] == ["invalid_body"] and [r.error for r in by[7]] == ["invalid_body"]
    eight = sorted(by[8], key=lambda r: r.position)
    assert eight[0].sentiment_label == "NEUTRAL" and eight[1].sentiment_label == "NEGATIVE"


def test_training_features_window_edges(spark):
    ev = datetime(2024, 1, 20, tzinfo=UTC)
    offsets = {1: timedelta(0), 2: timedelta(days=7), 3: timedelta(days=7, microseconds=1),
               4: timedelta(microseconds=-1)}
    feats, ents = [], []
    for pid, off in offsets.items():
        feats.append(Row(post_id=pid, created_at=ev - off, fetched_at=ev - off, written_at=ev - off,
                         title="t", score=pid, num_comments=0, post_type="link", author="a"))
        ents.append(Row(request_id=pid, post_id=pid, event_timestamp=ev))
    out = {r.request_id: r.score for r in FT.training_features(spark.createDataFrame(ents),
                                                               spark.createDataFrame(feats)).collect()}
    assert out == {1: 1, 2: 2, 3: None, 4: None}


def test_training_features_take_all_fields_from_one_version(spark):
    ev = datetime(2024, 1, 20, tzinfo=UTC)
    feats = [Row(post_id=1, created_at=ev - timedelta(days=1), fetched_at=ev, written_at=ev, title="t", score=5,
                 num_comments=3, post_type="self", author="old"),
             Row(post_id=1, created_at=ev - timedelta(hours=1), fetched_at=ev, written_at=ev, title="t", score=9,
                 num_comments=None, post_type="link", author="new")]
    ents = [Row(request_id=1, post_id=1, event_timestamp=ev), Row(request_id=2, post_id=99, event_timestamp=ev)]
    out = {r.request_id: r for r in FT.training_features(spark.createDataFrame(ents),
                                                         spark.createDataFrame(feats)).collect()}
    assert (out[1].score, out[1].num_comments, out[1].author) == (9, None, "new")
    assert out[2].score is None


def _message(value, partition=0, offset=0):
    return (None if value is None else b"k", None if value is None else value.encode("utf-8"), "raw-posts",
            partition, offset, T0, 0)


GOOD = ('{"id": %s, "title": "t", "text": null, "url": null, "author": "a", "score": 1, '
        '"num_comments": 0, "created_at": "2024-01-01T00:00:00Z", "fetched_at": "2024-01-01T00:00:01.5+00:00"}')


def test_decode_accepts_lenient_integers_and_rejects_bad_records(spark):
    # Messages below are made up for the test.
    values = [GOOD % "1", GOOD % '"2"', GOOD % "3.0", GOOD % "3.5", GOOD.replace('"title": "t"', '"title": 5') % "6",
              GOOD.replace('"author": "a", ', "") % "7", '{"id": 8', None, "null",
              GOOD.replace('"text": null, "url": null, ', "") % "10", GOOD.replace('"title": "t"', '"title": null') % "11"]
    msgs = spark.createDataFrame([_message(v, offset=i) for i, v in enumerate(values)], POST_MESSAGES)
    good = {r.offset: r for r in MS.decode_messages(msgs).collect()}
    bad = {r.offset: r.error for r in MS.decode_rejects(msgs).collect()}
    assert set(good) == {0, 1, 2, 9}
    assert good[1].id == 2 and good[2].id == 3
    assert good[0].fetched_at == datetime(2024, 1, 1, 0, 0, 1, 500000)
    assert bad == {3: "bad_type", 4: "bad_type", 5: "missing_field", 6: "invalid_json", 7: "invalid_json",
                   8: "invalid_json", 10: "bad_type"}


def test_conform_keeps_string_type_when_all_text_is_null(spark):
    msgs = spark.createDataFrame([_message(GOOD % "1")], POST_MESSAGES)
    conformed = MS.conform_posts(MS.decode_messages(msgs))
    assert dict(conformed.dtypes)["text"] == "string" and dict(conformed.dtypes)["url"] == "string"


def test_encode_then_decode_is_identity_for_odd_strings(spark):
    # Odd strings below are made up for the test: controls, quotes, non-ASCII, emoji.
    titles = ["plain", 'quote " and \\ backslash', "ctrl \u001f\u000b\n\t", "é中\U0001f600", "\\u001F literal"]
    rows = [Row(id=i, title=t, text=None if i % 2 else t, url=None, author="a", score=-i, num_comments=i,
                created_at=datetime(2024, 1, 1, 0, 0, i, i * 7, tzinfo=UTC), fetched_at=T0) for i, t in enumerate(titles)]
    posts = spark.createDataFrame(rows, POST)
    enc = MS.encode_messages(posts, keep=["id"]).withColumn("partition", F.lit(0)).withColumn("offset", F.col("id"))
    enc = enc.withColumn("topic", F.lit("t")).withColumn("timestamp", F.lit(T0)).withColumn("timestampType", F.lit(0))
    back = {r.id: r for r in MS.decode_messages(enc.select(*[f.name for f in POST_MESSAGES.fields])).collect()}
    assert len(back) == len(rows)
    for r in rows:
        b = back[r.id]
        assert (b.title, b.text, b.score, b.created_at) == (r.title, r.text, r.score, r.created_at.replace(tzinfo=None))
    value = MS.encode_messages(posts).where("id = 2").collect()[0].value.decode()
    assert "\\u001f" in value and "\\u000b" in value and "\\u001F" not in value


def test_dataset_drift_share_and_empty_batches(spark):
    per_feature = spark.createDataFrame(
        [(1, "score", "ks", 0.01, True, 1), (1, "num_comments", "ks", 0.5, False, 0)],
        "batch_id long, feature string, test string, drift_score double, drifted boolean, drifted_int int")
    batches = spark.createDataFrame([(1,), (2,)], "batch_id long")
    from postpulse.operators.drift import dataset_drift
    out = {r.batch_id: r for r in dataset_drift(per_feature, batches).collect()}
    assert (out[1].drift_share, out[1].dataset_drift) == (0.5, False)
    assert (out[2].drift_share, out[2].dataset_drift, out[2].details) == (0.0, False, {})


def test_write_history_days_uses_first_write_date_and_replaces_batches(spark, tmp_path):
    from postpulse.sources.sinks import write_history_days
    path = str(tmp_path / "history")
    spark.sparkContext.setCheckpointDir(str(tmp_path / "ckpt"))
    first = [history_row(id=1, batch_id=1, written_at=datetime(2024, 3, 5, 23, 59, tzinfo=UTC), created_at=datetime(2020, 1, 1, tzinfo=UTC)),
             history_row(id=2, batch_id=2, written_at=datetime(2024, 3, 5, 12, 0, tzinfo=UTC))]
    write_history_days(spark.createDataFrame(first, POST_HISTORY), path)
    replay = [history_row(id=1, batch_id=1, score=99, written_at=datetime(2024, 3, 5, 23, 59, tzinfo=UTC))]
    write_history_days(spark.createDataFrame(replay, POST_HISTORY), path)
    back = spark.read.parquet(path)
    rows = sorted((r.batch_id, r.score, r.year, r.month, r.day) for r in back.collect())
    assert rows == [(1, 99, 2024, 3, 5), (2, 1, 2024, 3, 5)]
    assert back.where("year = 2024 and month = 3 and day = 5").count() == 2


def test_replay_after_midnight_stays_in_its_first_folder(spark, tmp_path):
    from postpulse.sources.sinks import write_history_days
    path = str(tmp_path / "history")
    spark.sparkContext.setCheckpointDir(str(tmp_path / "ckpt"))

    def write(*rows):
        write_history_days(spark.createDataFrame([history_row(id=b, batch_id=b, score=s, written_at=t)
                                                  for b, s, t in rows], POST_HISTORY), path)

    late, next_day = datetime(2024, 12, 31, 23, 59, tzinfo=UTC), datetime(2025, 1, 1, 0, 5, tzinfo=UTC)
    write((1, 10, late), (2, 20, late), (None, 30, late))
    files = set((tmp_path / "history").glob("year=*/**/*.parquet"))
    write((3, 40, next_day))
    assert files < set((tmp_path / "history").glob("year=*/**/*.parquet"))
    write((1, 11, next_day), (4, 50, next_day))
    rows = {(r.batch_id, r.score, r.year, r.month, r.day) for r in spark.read.parquet(path).collect()}
    assert rows == {(1, 11, 2024, 12, 31), (2, 20, 2024, 12, 31), (None, 30, 2024, 12, 31),
                    (3, 40, 2025, 1, 1), (4, 50, 2025, 1, 1)}


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_nearest_rank_matches_sorting(spark, percent):
    import numpy as np

    from postpulse.operators.quantile import nearest_rank
    rng = np.random.default_rng(5)
    rows = []
    # A hot group, tied values, a one-value group, a two-row group and spread-out values.
    rows += [("hot", float(v)) for v in np.round(rng.exponential(0.05, 3000), 6)]
    rows += [("ties", 0.25)] * 40 + [("ties", 0.5)] * 3
    rows += [("one", 7.0)]
    rows += [("two", 1.0), ("two", 1e-9)]
    rows += [("wide", float(v)) for v in [1e-12, 1e-6, 1e-3, 1.0, 1e3, 1e6, 40.0, 0.0]]
    rows += [("signed", float(v)) for v in [*rng.normal(0, 1e-3, 500), -1e9, 1e300, float("inf"), float("-inf")]]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.q) for r in nearest_rank(df, ["g"], "x", percent, "q").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        xs = sorted(x for k, x in rows if k == g)
        want[g] = (len(xs), xs[-(-percent * len(xs) // 100) - 1])
    assert got == want


def test_p95_series_matches_sorted_durations(spark):
    from collections import defaultdict

    from conftest import data_dir
    from postpulse.sources.tables import read_table
    requests = R.served_requests(read_table(spark, data_dir("sf0.01"), "http_log"))
    durations = defaultdict(list)
    for r in requests.select((F.floor(F.unix_timestamp("ts") / 300) * 300).alias("start"), "path", "duration_s").collect():
        durations[r.start, r.path].append(r.duration_s)
    want = {k: (len(v), sorted(v)[-(-95 * len(v) // 100) - 1]) for k, v in durations.items()}
    start = F.unix_timestamp("bucket_start").alias("start")
    exact = {(r.start, r.path): (r.requests, r.p95_latency)
             for r in R.request_rate_p95(requests).select(start, "path", "requests", "p95_latency").collect()}
    sketched = {(r.start, r.path): (r.requests, r.p95_latency)
                for r in R.request_rate_p95_approx(requests).select(start, "path", "requests", "p95_latency").collect()}
    assert len(want) > 0 and exact == want and sketched == want


def test_daily_gains_with_ties_and_gaps_between_days(spark):
    at = lambda day, hour=0: datetime(2025, 6, day, hour, tzinfo=UTC)
    rows = [(1, 5, at(1)), (1, 9, at(1, 3)), (1, 12, at(4)), (2, 9, at(1)), (2, 8, at(2)), (3, 3, at(4)), (4, 2, at(1))]
    versions = spark.createDataFrame([(i, s, t, "t", None) for i, s, t in rows],
                                     "id bigint, score bigint, fetched_at timestamp, title string, text string")
    got = sorted((r.day.day, r.place, r.id, r.gain) for r in H.daily_gains(versions, most=2).collect())
    assert got == [(1, 1, 1, 9), (1, 2, 2, 9), (2, 1, 2, -1), (4, 1, 1, 3), (4, 2, 3, 3)]
