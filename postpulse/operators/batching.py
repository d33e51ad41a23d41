"""Cutting the consumer's input into micro-batches.

``assign_batches``: fixed 5-second windows of arrival time, at most 100 rows per
batch inside a window.  One shuffle on the window.

``assign_batches_arrival``: the consumer's own rule, which is sequential: a
batch opens at its first post and closes at 100 posts or 5 seconds.  It is made
exact and parallel by cutting time into chunks.  The only thing a chunk needs
from the past is how many of its leading rows join the batch still open at its
start (0 to 99), so each chunk first summarises its result for every such
count; a single pass over the one-row-per-chunk summaries then fixes the real
count and the first batch number of every chunk, and the chunks are labelled
in parallel.  No task ever holds more than one chunk.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_ROWS = 100
WINDOW_SECONDS = 5


def batch_ids(rows: DataFrame, max_rows: int = MAX_ROWS, seconds: int = WINDOW_SECONDS,
              time: str = "timestamp") -> DataFrame:
    """Append window_start and batch_id = (window start in epoch seconds /
    seconds) * 1000 + chunk, where chunk is the row's 0-based position in its
    window (by time, partition, offset) divided by max_rows."""
    start = F.floor(F.unix_micros(time) / F.lit(seconds * 1_000_000)) * seconds
    rows = rows.withColumn("window_start", F.timestamp_seconds(start))
    pos = F.row_number().over(Window.partitionBy("window_start").orderBy(time, "partition", "offset")) - 1
    chunk = F.floor(pos / F.lit(max_rows)).cast("bigint")
    return rows.withColumn("batch_id", (F.unix_seconds("window_start") / F.lit(seconds)).cast("bigint") * 1000 + chunk)


def assign_batches(posts: DataFrame, max_rows: int = MAX_ROWS, seconds: int = WINDOW_SECONDS,
                   time: str = "timestamp") -> DataFrame:
    """(partition, offset, batch_id, window_start) of every row."""
    return batch_ids(posts, max_rows, seconds, time).select("partition", "offset", "batch_id", "window_start")


def _next_starts(ts: np.ndarray, max_rows: int, span_us: int) -> np.ndarray:
    """For every row i, the row that opens the next batch if a batch opens at i."""
    idx = np.arange(len(ts))
    by_time = np.searchsorted(ts, ts + span_us, side="left")
    return np.minimum(idx + max_rows, by_time)


def _chunk_summary(max_rows: int, span_us: int):
    def summarise(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["__us", "partition", "offset"], kind="mergesort")
        ts = pdf["__us"].to_numpy(dtype=np.int64)
        n = len(ts)
        nxt = _next_starts(ts, max_rows, span_us)
        count = np.zeros(n, dtype=np.int64)
        last_t0 = np.zeros(n, dtype=np.int64)
        last_size = np.zeros(n, dtype=np.int64)
        for s in range(n - 1, -1, -1):
            j = nxt[s]
            if j >= n:
                count[s], last_t0[s], last_size[s] = 1, ts[s], n - s
            else:
                count[s], last_t0[s], last_size[s] = count[j] + 1, last_t0[j], last_size[j]
        k = min(max_rows, n)
        return pd.DataFrame({
            "__chunk": [key[0]], "n": [n], "head": [ts[:k].tolist()],
            "count": [count[:k].tolist()], "last_t0": [last_t0[:k].tolist()], "last_size": [last_size[:k].tolist()],
        })
    return summarise


_SUMMARY = T.StructType([
    T.StructField("__chunk", T.LongType()), T.StructField("n", T.LongType()),
    T.StructField("head", T.ArrayType(T.LongType())), T.StructField("count", T.ArrayType(T.LongType())),
    T.StructField("last_t0", T.ArrayType(T.LongType())), T.StructField("last_size", T.ArrayType(T.LongType())),
])
_RESOLVED = T.StructType([T.StructField("__chunk", T.LongType()), T.StructField("__entry", T.LongType()),
                          T.StructField("__first_seq", T.LongType())])


def _resolve(max_rows: int, span_us: int):
    def resolve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("__chunk")
        out_chunk, out_entry, out_seq = [], [], []
        state = None
        opened = 0
        for row in pdf.itertuples(index=False):
            head = np.asarray(row.head, dtype=np.int64)
            if state is None:
                a = 0
            else:
                t0, size = state
                a = min(max_rows - size, int(np.searchsorted(head, t0 + span_us, side="left")))
            out_chunk.append(row.__chunk if hasattr(row, "__chunk") else row[0])
            out_entry.append(a)
            out_seq.append(opened)
            if a >= row.n:
                state = (state[0], state[1] + int(row.n))
            else:
                opened += int(row.count[a])
                state = (int(row.last_t0[a]), int(row.last_size[a]))
        return pd.DataFrame({"__chunk": out_chunk, "__entry": out_entry, "__first_seq": out_seq})
    return resolve


def _label(max_rows: int, span_us: int):
    def label(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["__us", "partition", "offset"], kind="mergesort")
        ts = pdf["__us"].to_numpy(dtype=np.int64)
        n = len(ts)
        entry = int(pdf["__entry"].iloc[0])
        first = int(pdf["__first_seq"].iloc[0])
        seq = np.full(n, first - 1, dtype=np.int64)
        nxt = _next_starts(ts, max_rows, span_us)
        s, k = entry, 0
        while s < n:
            e = min(int(nxt[s]), n)
            seq[s:e] = first + k
            s, k = e, k + 1
        return pd.DataFrame({"partition": pdf["partition"].to_numpy(), "offset": pdf["offset"].to_numpy(),
                             "batch_seq": seq})
    return label


TARGET_CHUNK_ROWS = 2_000_000


def chunk_width(rows: DataFrame, target_rows: int = TARGET_CHUNK_ROWS, least: int = 60,
                most: int = 7 * 86_400) -> int:
    """Seconds per chunk so that an average chunk holds about ``target_rows`` rows."""
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.min("__us").alias("lo"), F.max("__us").alias("hi")).first()
    if not stats["n"]:
        return most
    span = max(1, (stats["hi"] - stats["lo"]) // 1_000_000 + 1)
    return int(min(most, max(least, span * target_rows // stats["n"])))


def assign_batches_arrival(posts: DataFrame, max_rows: int = MAX_ROWS, seconds: int = WINDOW_SECONDS,
                           chunk_seconds: int | None = None, time: str = "timestamp") -> DataFrame:
    """batch_seq of every row under the open-at-first-row, close-at-100-rows-or-5-seconds rule.

    ``chunk_seconds`` (default: sized from the data to about two million rows
    per chunk) sets the unit of parallel work."""
    span_us = seconds * 1_000_000
    rows = posts.select("partition", "offset", F.unix_micros(time).alias("__us"))
    if chunk_seconds is None:
        chunk_seconds = chunk_width(rows)
    rows = rows.withColumn("__chunk", F.floor(F.col("__us") / F.lit(chunk_seconds * 1_000_000)).cast("bigint"))
    summary = rows.groupBy("__chunk").applyInPandas(_chunk_summary(max_rows, span_us), _SUMMARY)
    resolved = (summary.withColumn("__all", F.lit(0)).groupBy("__all")
                .applyInPandas(lambda pdf: _resolve(max_rows, span_us)(pdf.drop(columns="__all")), _RESOLVED))
    labelled = (rows.join(F.broadcast(resolved), "__chunk")
                .groupBy("__chunk").applyInPandas(
                    _label(max_rows, span_us),
                    "partition int, offset bigint, batch_seq bigint"))
    return labelled
