"""The consumer's states: open windows, the expiring cache, a supplied drift baseline and compaction."""

import json
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.functions import stats
from postpulse.operators.sentiment import LexiconModel
from postpulse.schemas import POST_MESSAGES
from postpulse.streaming import consumer as C

START = datetime(2025, 6, 1, tzinfo=timezone.utc)
MODEL = LexiconModel({"good": 2, "bad": -2})


def messages(spark, posts):
    """Made-up topic messages from (post id, score, seconds after the start); the offset is the position."""
    rows = []
    for offset, (post, score, seconds) in enumerate(posts):
        at = START + timedelta(seconds=seconds)
        value = {"id": post, "title": "good" if score % 2 else "bad", "text": None, "url": None, "author": "a", "score": score,
                 "num_comments": score % 4, "created_at": START.isoformat(), "fetched_at": at.isoformat()}
        rows.append((str(post).encode(), json.dumps(value).encode(), "raw-posts", 0, offset, at, 0))
    return spark.createDataFrame(rows, POST_MESSAGES)


def rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_cache_records_expire_a_day_after_their_last_write(spark, tmp_path):
    hour, outputs = 3600, C.ConsumerOutputs(str(tmp_path))
    topic = messages(spark, [(1, 5, 0), (2, 6, 0), (1, 7, 10 * hour), (3, 8, 24 * hour), (2, 9, 23 * hour), (4, 1, 40 * hour)])
    live = []
    for epoch, offsets in enumerate([(0, 1, 2), (3,), (4,), (5,)]):
        for _ in range(2):  # a new consumer each time, as after a restart, and a replay
            C.Consumer(spark, MODEL, outputs, parts=("cache",))(topic.where(F.col("offset").isin(*offsets)), epoch)
        live.append(rows(C.read_cache(spark, outputs), "id", "score"))
    assert live == [[(1, "7"), (2, "6")], [(1, "7"), (3, "8")], [(1, "7"), (2, "9"), (3, "8")], [(2, "9"), (3, "8"), (4, "1")]]
    assert rows(C.read_cache(spark, outputs, with_expired=True), "id", "score") == [(1, "7"), (2, "9"), (3, "8"), (4, "1")]


def test_history_is_read_only_for_closed_windows(spark, tmp_path, monkeypatch):
    posts = [(k, k, 2 * k) for k in range(40)]
    posts += [(100 + k, k, 7200 + k) for k in range(20)] + [(200, 1, 0)]  # the last one joins the first window late
    topic, looked = messages(spark, posts), []
    plain = C.read_history
    monkeypatch.setattr(C, "read_history", lambda *a, **k: looked.append(k) or plain(*a, **k))
    cut, once = (C.ConsumerOutputs(str(tmp_path / name)) for name in ("cut", "once"))
    consumer = C.Consumer(spark, MODEL, cut, parts=("history", "metrics"))
    for epoch, (low, high) in enumerate([(0, 21), (21, 40), (40, 60), (60, 61)]):
        consumer(topic.where(F.col("offset").between(low, high - 1)), epoch)
        assert bool(looked) == (epoch == 3)
    C.Consumer(spark, MODEL, once, parts=("history", "metrics"))(topic, 0)
    columns = ["offset", "id", "batch_id", "sentiment_label"]
    assert rows(plain(spark, cut), *columns) == rows(plain(spark, once), *columns)
    assert spark.read.parquet(cut.history).count() > len(posts)
    C.compact_history(spark, cut)
    assert rows(spark.read.parquet(cut.compacted + "/epoch=4"), *columns) == rows(plain(spark, once), *columns)
    consumer(messages(spark, posts + [(300, 3, 7219)]).where("offset = 61"), 4)
    assert plain(spark, cut).count() == len(posts) + 1


def test_supplied_baseline_holds_for_any_cut_and_over_a_restart(spark, tmp_path):
    rng = np.random.default_rng(6)
    base = rng.integers(0, 12, 200)
    counts = [("score", float(v), int(n)) for v, n in zip(*np.unique(base, return_counts=True))]
    baseline = spark.createDataFrame(counts, "feature string, value double, rows bigint")
    posts = [(k, int(rng.integers(0, 25)), k // 10) for k in range(120)]
    topic, found = messages(spark, posts), []
    for name, cuts in (("one", [0, 120]), ("two", [0, 77, 120])):
        outputs = C.ConsumerOutputs(str(tmp_path / name))
        for epoch, (low, high) in enumerate(zip(cuts, cuts[1:])):
            given = baseline if epoch == 0 else baseline.limit(1)  # the stored baseline counts after a restart
            C.Consumer(spark, MODEL, outputs, parts=("drift",), baseline=given)(
                topic.where(F.col("offset").between(low, high - 1)), epoch)
        found.append({r.batch_id: r for r in C.read_drift(spark, outputs).drop("epoch").collect()})
        batches = C.read_history(spark, outputs).select("batch_id", "score").toPandas().groupby("batch_id")["score"]
    assert found[0] == found[1] and len(found[0]) == len(batches) == 3
    for batch, scores in batches:
        points = np.union1d(base, scores)
        below = [np.searchsorted(np.sort(x), points, side="right") for x in (base, scores.to_numpy())]
        gap = int(np.abs(below[0] * len(scores) - below[1] * len(base)).max())
        p = stats.ks_pvalue(gap, len(base), len(scores))
        report = found[0][batch]
        assert set(report.details) == {"score"} and report.details["score"].drift_score == pytest.approx(p)
        assert (report.drift_share, report.dataset_drift) == (float(p < 0.05), p < 0.05)
