"""Streaming jobs: a stop and restart from the checkpoint gives the same output
as one uninterrupted run, and replays do not duplicate output."""

import shutil
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from postpulse.operators.sentiment import LexiconModel
from postpulse.plans import streams
from postpulse.plans.streams import REQUESTS_SCHEMA
from postpulse.schemas import TABLES
from postpulse.sources import tables
from postpulse.sources.slices import run_in_time_order, time_slices
from postpulse.sources.tables import read_table
from postpulse.sources.topic import Topic
from postpulse.streaming import consumer as C
from postpulse.streaming import jobs as J
from postpulse.streaming import producer


@pytest.fixture(scope="module")
def split_topic(spark, tmp_path_factory):
    """The landed post topic cut into three files by offset."""
    src = read_table(spark, data_dir("sf0.01"), "post_messages")
    root = tmp_path_factory.mktemp("topic")
    parts = []
    for i, cond in enumerate(["offset % 3 = 0", "offset % 3 = 1", "offset % 3 = 2"]):
        out = root / f"part{i}"
        src.where(cond).coalesce(1).write.parquet(str(out))
        parts.append(next(p for p in out.iterdir() if p.name.endswith(".parquet")))
    return parts


def _history(spark, outputs):
    return sorted(tuple(r) for r in C.read_history(spark, outputs).select(
        "partition", "offset", "id", "sentiment_label", "sentiment_score", "batch_id").collect())


def test_consumer_restart_matches_single_run(spark, split_topic, tmp_path):
    model = LexiconModel.from_table(read_table(spark, data_dir("sf0.01"), "lexicon"))
    once_dir, resumed_dir = tmp_path / "once_in", tmp_path / "resumed_in"
    once_dir.mkdir()
    resumed_dir.mkdir()
    for p in split_topic:
        shutil.copy(p, once_dir / p.name.replace("part-", f"{p.parent.name}-"))
    once = C.ConsumerOutputs(str(tmp_path / "once"))
    C.run_consumer(spark, Topic("raw-posts", path=str(once_dir)), model, once)

    resumed = C.ConsumerOutputs(str(tmp_path / "resumed"))
    for p in split_topic[:2]:
        shutil.copy(p, resumed_dir / p.name.replace("part-", f"{p.parent.name}-"))
    C.run_consumer(spark, Topic("raw-posts", path=str(resumed_dir)), model, resumed, max_files_per_trigger=1)
    shutil.copy(split_topic[2], resumed_dir / split_topic[2].name.replace("part-", f"{split_topic[2].parent.name}-"))
    C.run_consumer(spark, Topic("raw-posts", path=str(resumed_dir)), model, resumed, max_files_per_trigger=1)

    assert _history(spark, resumed) == _history(spark, once)
    # Exactly one row per valid message, none twice.
    hist = C.read_history(spark, resumed)
    assert hist.count() == hist.select("partition", "offset").distinct().count()
    assert max(r["count"] for r in hist.groupBy("batch_id").count().collect()) <= 100
    # Drift rows: one per batch after the first, the same for both cuts.
    drift = [{r.batch_id: (r.drift_share, r.dataset_drift) for r in C.read_drift(spark, o).collect()}
             for o in (once, resumed)]
    assert drift[0] == drift[1]
    assert sorted(drift[0]) == sorted({r.batch_id for r in hist.select("batch_id").collect()})[1:]
    sizes = [{r.batch_id: (r.last_batch_size, r.avg_score) for r in
              C.newest_batches(spark.read.parquet(o.stats)).collect()} for o in (once, resumed)]
    assert sizes[0] == sizes[1]


def test_live_counts_of_one_run(spark, split_topic, tmp_path):
    """total_posts_cached is the number of posts with a message in the 24 hours up to the batch's newest."""
    model = LexiconModel.from_table(read_table(spark, data_dir("sf0.01"), "lexicon"))
    outputs = C.ConsumerOutputs(str(tmp_path / "out"))
    C.Consumer(spark, model, outputs)(spark.read.parquet(*map(str, split_topic)), 0)
    posts = C.read_history(spark, outputs).select("batch_id", "id", "timestamp").toPandas()
    newest = posts.groupby("batch_id")["timestamp"].max()
    day = timedelta(hours=24)
    want = {b: posts[(posts.timestamp <= t) & (posts.timestamp > t - day)].id.nunique() for b, t in newest.items()}
    assert {r.batch_id: r.total_posts_cached for r in spark.read.parquet(outputs.stats).collect()} == want


def test_consumer_replayed_epoch_replaces_its_output(spark, split_topic, tmp_path):
    model = LexiconModel.from_table(read_table(spark, data_dir("sf0.01"), "lexicon"))
    outputs = C.ConsumerOutputs(str(tmp_path / "out"))
    handler = C.Consumer(spark, model, outputs)
    batch = spark.read.parquet(str(split_topic[0]))
    handler(batch, 0)
    first = _history(spark, outputs)
    handler(batch, 0)  # the same epoch delivered again after a failure
    assert _history(spark, outputs) == first


def test_request_counts_stream_equals_batch_counts(spark, tmp_path):
    from postpulse.operators.requests import request_counts, served_requests
    base = data_dir("sf0.01")
    log = read_table(spark, base, "http_log")
    from postpulse.sources.tables import stream_table
    J.run_request_counts(stream_table(spark, base, "http_log"), str(tmp_path / "c"), str(tmp_path / "k"))
    per_minute = J.latest_per_key(spark, str(tmp_path / "c"), ["window_start", "path", "method", "status_code"],
                                  REQUESTS_SCHEMA)
    summed = {(r.path, r.method, r.status_code): r.n for r in
              per_minute.groupBy("path", "method", "status_code").agg(F.sum("requests").alias("n")).collect()}
    batch = {(r.path, r.method, r.status_code): r.requests for r in request_counts(served_requests(log)).collect()}
    assert summed == batch


def test_files_out_of_time_order_lose_no_events_in_small_micro_batches(spark, tmp_path):
    """The newest events lie in the oldest files; every micro-batch takes a bounded part of the rows."""
    jobs = (("http_log", "ts", J.count_landed_requests, streams.request_counts_stream, REQUESTS_SCHEMA),
            ("item_fetches", "fetched_at", J.dedup_landed, streams.dedup_posts, J.DEDUP_SCHEMA))
    for name, time, job, query, schema in jobs:
        rows = read_table(spark, data_dir("sf0.001"), name)
        for part in rows.withColumn("slice", F.ntile(3).over(Window.orderBy(F.desc(time)))).repartition(
                3, "slice").drop("slice").randomSplit([1.0, 1.0], 7):
            part.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        landed = read_table(spark, str(tmp_path), name)
        out = f"{tmp_path}/{name}-out"
        job(landed, out, f"{tmp_path}/{name}-checkpoint", rows_per_slice=rows.count() // 4)
        got = tables.read_output(spark, out, schema)
        assert got.select("epoch").distinct().count() > 2
        whole = query(spark, data_dir("sf0.001"))
        parts = got.select(*whole.columns).collect()
        assert sorted(tuple(map(str, r)) for r in parts) == sorted(tuple(map(str, r)) for r in whole.collect())
        assert parts


def test_a_stopped_run_goes_on_with_the_next_slice(spark, tmp_path):
    hours = spark.sql("select timestamp'2025-06-01 00:10:00' + make_dt_interval(0, h) as t, h from "
                      "(select explode(sequence(0, 5)) as h) union all select null, 9")
    assert [(b - a).total_seconds() for a, b in time_slices(hours, "t", 2)] == [7200] * 3
    taken, fail = [], ["stopped"]

    def handler(rows, epoch):
        if epoch == 1 and fail:
            raise RuntimeError(fail.pop())
        taken.append((epoch, sorted(r.h for r in rows.collect())))

    with pytest.raises(Exception, match="stopped"):
        run_in_time_order(hours, "t", handler, f"{tmp_path}/c", rows_per_slice=2)
    run_in_time_order(hours, "t", handler, f"{tmp_path}/c", rows_per_slice=2)
    assert taken == [(0, [0, 1]), (1, [2, 3]), (2, [4, 5])]
    assert run_in_time_order(hours.where("false"), "t", handler, f"{tmp_path}/empty") is None


def test_stream_queries_read_a_folder_like_one_file(spark, tmp_path):
    base, cut = data_dir("sf0.01"), tmp_path / "cut"
    for name in ("post_messages", "item_fetches", "lexicon"):
        spark.read.parquet(f"{base}/{name}.parquet").repartition(3).write.parquet(f"{cut}/{name}.parquet")
    for query in (streams.read_post_stream, streams.dedup_posts, streams.drift_monitor):
        whole, parts = ([tuple(map(str, r)) for r in query(spark, d).collect()] for d in (base, str(cut)))
        assert sorted(whole) == sorted(parts) and whole


def test_empty_topic_gives_empty_results(spark, tmp_path):
    base = data_dir("sf0.01")
    for name, rows in (("post_messages", 0), ("lexicon", 50)):
        spark.read.parquet(f"{base}/{name}.parquet").limit(rows).write.parquet(f"{tmp_path}/{name}.parquet")
    for query in (streams.consume_post_topic, streams.upsert_post_cache, streams.drift_gauges):
        assert query(spark, str(tmp_path)).count() == 0


def _counter(spark):
    """A count of values, and a function that adds each value it passes on."""
    count = spark.sparkContext.accumulator(0)

    def passed(value):
        count.add(1)
        return value

    return count, F.udf(passed, "string").asNondeterministic()


def test_a_producer_run_checks_each_fetch_once(spark, tmp_path):
    day = datetime(2025, 6, 1, tzinfo=timezone.utc)
    polls = spark.createDataFrame([(1, day + timedelta(hours=1), [1, 2, 3])], TABLES["feed_polls"])
    # Made-up items; the last has no time.
    payloads = ['{"id": 1, "time": 5, "title": "a"}', '{"id": 2, "time": 6, "title": "b"}', '{"id": 3}']
    fetches = spark.createDataFrame([(k, k, day, 200, p) for k, p in enumerate(payloads, 1)],
                                    "fetch_id long, item_id long, fetched_at timestamp, status_code int, payload string")
    count, passed = _counter(spark)
    sent = producer.Producer(spark, f"{tmp_path}/p").run(polls, fetches.withColumn("payload", passed("payload")))
    assert sorted(r.id for r in sent.collect()) == [1, 2]
    assert spark.read.parquet(f"{tmp_path}/p/quarantine").count() == 1
    assert count.value == 3


def test_the_consumer_validates_each_message_once(spark, tmp_path, monkeypatch):
    # Made-up messages without the fields of a post.
    messages = spark.createDataFrame([(0, k, datetime(2025, 6, 1, tzinfo=timezone.utc), b"1", b"{}") for k in range(5)],
                                     "partition int, offset long, timestamp timestamp, key binary, value binary")
    count, passed = _counter(spark)
    validate = C.validate_messages
    monkeypatch.setattr(C, "validate_messages", lambda m: validate(m).withColumn("error", passed("error")))
    outputs = C.ConsumerOutputs(str(tmp_path))
    C.Consumer(spark, LexiconModel({"good": 1}), outputs)(messages, 0)
    assert spark.read.parquet(outputs.rejects).count() == 5
    assert count.value == 5
