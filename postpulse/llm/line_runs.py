"""Remove runs of lines that repeat an earlier passage of the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.shared import staged

# Two 64-bit lanes per name; odd multipliers of the mixing step of each lane.
MIX = np.array([[0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F],
                [0xD6E8FEB86659FD93, 0xA0761D6478BD642F]], dtype=np.uint64)


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The name of two neighbouring stretches, from their names."""
    mixed = left * MIX[0] + right
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX[1]
    return mixed ^ (mixed >> np.uint64(29))


def suffix_prefixes(text: str, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(names, first line, line after the last) of the shortest stretches with ``min_words``.

    Line ids are hashes of each line's words.  Prefix doubling names stretches of
    1, 2, 4, ... lines from the names of their halves, until they hold enough words;
    two overlapping powers of two then name a stretch of any length.  There is one
    stretch for each line that it can start at and one for each it can end at, so
    together they cover every longer run from its first line to its last.
    """
    words = [line.split() for line in text.split("\n")]
    total = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    n = len(words)
    at = np.arange(n)
    ends = np.searchsorted(total, total[:-1] + min_words)
    starts = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    begin = np.concatenate([at[ends <= n], starts[starts >= 0]])
    end = np.concatenate([ends[ends <= n], at[starts >= 0] + 1])
    begin, end = np.unique(np.stack([begin, end]), axis=1)
    names = np.zeros((len(begin), 2), dtype=np.uint64)
    if not len(begin):
        return names, begin, end
    ids = b"".join(xxhash.xxh3_128_digest(" ".join(w).encode("utf-8", "surrogatepass")) for w in words)
    level, width = np.frombuffer(ids, dtype=np.uint64).reshape(-1, 2), 1
    size = end - begin
    while True:
        now = (size >= width) & (size < 2 * width)
        names[now] = _pair(_pair(level[begin[now]], level[end[now] - width]),
                           size[now, None].astype(np.uint64))
        if 2 * width > size.max():
            return names, begin, end
        level = _pair(level[:-width], level[width:])
        width *= 2


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Lines of ``docs`` (doc_id, text) that repeat an earlier run of ``min_words`` words or more.

    Returns one row per document with such lines: doc_id, ``text_hash`` (XXH64 of the
    text) and ``cuts``, a flat array of line ranges [from, to, from, to, ...] to
    delete; a range ends before ``to``.  The earliest copy by (doc_id, text_hash, line) stays.
    A repeat that overlaps the first copy in its own document starts after that copy.

    Suffixes of the documents' line sequences are brought together by the name of
    their first ``min_words`` words' lines: those with equal names form one interval
    of the suffix array whose common prefix is at least that long, and the union of
    its stretches is the maximal repeated run.  Equal names combine before the
    shuffle, and the join back is split where one passage is in very many documents.
    """
    def prefixes(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            found = [suffix_prefixes(t, min_words) for t in part["text"]]
            counts = [len(b) for _, b, _ in found]
            names = np.concatenate([n for n, _, _ in found]) if found else np.zeros((0, 2), np.uint64)
            yield pd.DataFrame({
                "high": names[:, 0].view(np.int64), "low": names[:, 1].view(np.int64),
                "doc_id": np.repeat(part["doc_id"].to_numpy(), counts),
                "text_hash": np.repeat(part["text_hash"].to_numpy(), counts),
                "begin": np.concatenate([b for _, b, _ in found] or [[]]).astype(np.int32),
                "end": np.concatenate([e for _, _, e in found] or [[]]).astype(np.int32)})

    texts = (docs.where("doc_id is not null and text is not null")
             .select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash")))
    suffixes = staged(texts.mapInPandas(
        prefixes, "high bigint, low bigint, doc_id bigint, text_hash bigint, begin int, end int"),
        "line-suffixes")
    intervals = staged(
        suffixes.groupBy("high", "low")
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "text_hash", "begin", "end")).alias("first"))
        .where("copies > 1").select("high", "low", "first"), "line-intervals")
    same_doc = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    return (suffixes.join(intervals, ["high", "low"])
            .withColumn("from", F.when(same_doc, F.greatest("begin", "first.end")).otherwise(F.col("begin")))
            .where(~(same_doc & (F.col("begin") == F.col("first.begin"))) & (F.col("from") < F.col("end")))
            .groupBy("doc_id", "text_hash")
            .agg(F.flatten(F.collect_set(F.array("from", "end"))).alias("cuts")))


def without_lines(text: str | None, cuts: np.ndarray | None) -> str | None:
    """``text`` without the lines in the flat ranges ``cuts``; null where there is nothing to cut."""
    if text is None or cuts is None:
        return None
    lines = text.split("\n")
    ranges = np.asarray(cuts).reshape(-1, 2)
    depth = np.zeros(len(lines) + 1, dtype=np.int64)
    np.add.at(depth, ranges[:, 0], 1)
    np.add.at(depth, ranges[:, 1], -1)
    return "\n".join(line for line, d in zip(lines, np.cumsum(depth)) if d == 0)


def dedup_line_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted from ``text``.

    A run is one or more whole lines with ``min_words`` words or more in all; lines
    are equal if their words are.  The earliest copy by (doc_id, line) stays, and
    shorter repeats stay everywhere.  Different texts with one doc_id are documents of
    their own, in the order of their hashes.  All rows and columns are kept; a text that is
    all repeats becomes empty.  Rows without doc_id or text are returned unchanged,
    and repeated rows of one doc_id with equal text are treated as one document.
    """
    runs = repeated_runs(docs, min_words).select(
        F.col("doc_id").alias("_cut_id"), F.col("text_hash").alias("_cut_hash"), F.col("cuts").alias("_cuts"))
    marked = docs.join(runs, (docs["doc_id"] == F.col("_cut_id"))
                       & (F.xxhash64(docs["text"]) == F.col("_cut_hash")), "left")

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([without_lines(t, c) for t, c in zip(texts, cuts)], dtype=object)

    shorter = shortened(F.when(F.col("_cuts").isNotNull(), docs["text"]), F.col("_cuts"))
    return marked.select(*[F.coalesce(shorter, docs[c]).alias(c) if c == "text" else docs[c]
                           for c in docs.columns])
