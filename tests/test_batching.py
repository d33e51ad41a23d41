"""Arrival batching against the sequential rule, on random arrival times."""

from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from postpulse.operators.batching import assign_batches, assign_batches_arrival

T0 = datetime(2025, 6, 1, tzinfo=timezone.utc)


def sequential(rows, max_rows=100, span=timedelta(seconds=5)):
    out, seq, t0, size = {}, -1, None, 0
    for ts, part, off in sorted(rows):
        if t0 is None or size >= max_rows or ts >= t0 + span:
            seq, t0, size = seq + 1, ts, 0
        size += 1
        out[(part, off)] = seq
    return out


@pytest.mark.parametrize("seed,chunk", [(1, 60), (2, 7), (3, 3600)])
def test_arrival_batches_match_sequential_rule(spark, seed, chunk):
    rng = np.random.default_rng(seed)
    # Bursts of near-simultaneous rows (more than 100 within 5 s) separated by gaps.
    gaps = rng.choice([0.0, 0.01, 0.02, 0.7, 3.0, 9.0], size=1500, p=[0.1, 0.4, 0.2, 0.15, 0.1, 0.05])
    times = np.cumsum(gaps)
    rows = [(T0 + timedelta(seconds=float(t)), int(i % 3), int(i)) for i, t in enumerate(times)]
    rows.append((rows[10][0], 2, 10_000))  # a timestamp tie, broken by partition then offset
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long")
    got = {(r.partition, r.offset): r.batch_seq for r in
           assign_batches_arrival(df, chunk_seconds=chunk).collect()}
    assert got == sequential(rows)


def test_fixed_window_batches_hold_at_most_100_rows(spark):
    rows = [(T0 + timedelta(milliseconds=10 * i), 0, i) for i in range(250)]
    df = spark.createDataFrame(rows, "timestamp timestamp, partition int, offset long")
    out = assign_batches(df).groupBy("batch_id").count().collect()
    assert sorted(r["count"] for r in out) == [50, 100, 100]
