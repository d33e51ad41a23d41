"""Hard negatives of anchor vectors: near rows of another label, by exact packed products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.shared import staged

# Rows that are compared at once: anchors by candidates.  A task works on few anchors at a time.
ANCHORS, CANDIDATES, SLICE = 1_024, 4_096, 128
# Bits of a whole number that a double holds exactly.
EXACT_BITS = 53
NOT_ONE = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers: anchors by candidates.

    All components are raised by one bias, so none is negative.  Those of several
    candidates then stand in separate fields of one wide number, each field wide enough for a
    whole sum of products: one multiplication per anchor component serves them all.  The
    wide numbers are doubles while sums stay exact in them, and Python integers otherwise.
    """
    count, dims = candidates.shape
    if not (count and dims and len(anchors)):
        return np.zeros((len(anchors), count), dtype=np.int64)
    low = int(min(anchors.min(), candidates.min()))
    most = int(max(anchors.max(), candidates.max())) - low
    width = max(1, (dims * most * most).bit_length())
    exact = width <= EXACT_BITS
    fields = EXACT_BITS // width if exact else 8
    whole = (lambda rows: rows.astype(np.float64)) if exact else np.vectorize(int, otypes=[object])
    a, c = whole(anchors) - low, whole(candidates) - low
    rows = -(-count // fields)
    words = np.zeros((rows, dims), dtype=a.dtype)
    for field in range(fields):
        part = c[field * rows:(field + 1) * rows]
        words[:len(part)] += part * 2 ** (width * field)
    packed, found = a @ words.T, []
    for _ in range(fields):
        rest = np.floor(packed * 2.0 ** -width) if exact else packed >> width
        found.append(packed - rest * 2 ** width)
        packed = rest
    raised = np.concatenate(found, axis=1)[:, :count]
    products = raised + low * (a.sum(axis=1)[:, None] + c.sum(axis=1)[None, :]) + dims * low * low
    return products.astype(np.int64) if exact else products


def best_columns(scores: np.ndarray, allowed: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``most`` highest allowed scores of each row; earlier columns win ties."""
    if scores.dtype == object:
        scores = np.unique(scores, return_inverse=True)[1].reshape(scores.shape)
    count = scores.shape[1]
    order = np.where(allowed, scores * count + np.arange(count)[::-1], NOT_ONE)
    top = np.argpartition(order, count - most, axis=1)[:, -most:] if count > most else np.tile(np.arange(count), (len(order), 1))
    row = np.repeat(np.arange(len(order)), top.shape[1])
    kept = order[row, top.ravel()] > NOT_ONE
    return row[kept], top.ravel()[kept]


def grouped_rows(rows: DataFrame, size: int, group: str) -> DataFrame:
    """``rows`` (vec_id, label, parts) in groups of about ``size``, one row each with its columns as binary."""
    groups = max(1, -(-rows.count() // size))

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        parts = part["parts"].to_list()
        table = np.zeros((len(parts), max(map(len, parts), default=0)))
        for k, values in enumerate(parts):
            table[k, :len(values)] = values
        small = np.abs(table).max(initial=0) < 2 ** 15
        return pd.DataFrame({group: part[group].iloc[:1].to_numpy(), "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                             "labels": [part["label"].to_numpy(np.int64).tobytes()], "width": [table.shape[1]],
                             "small": [small], "parts": [table.astype(np.int16 if small else np.float64).tobytes()]})

    return staged(rows.withColumn(group, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")).groupBy(group).applyInPandas(
        packed, f"{group} int, ids binary, labels binary, width int, small boolean, parts binary"), f"vector-{group}")


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, scale: int = 256,
                        least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (vec_id, embedding, label) for which ``anchor`` holds.

    Components are floor(``scale`` * x), and a score is the inner product with the anchor; higher
    scores come first, ties by smaller vec_id.  The anchor's ``positives`` first other rows of
    its label are its positives.  For each of them the ``negatives`` first rows of other labels are
    returned whose score is from ``least_percent`` to ``most_percent`` of the positive's: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a null vec_id or label, or a vector that is null or holds null or non-finite numbers,
    take no part.  Of several rows with one vec_id the one with the smallest label, then vector,
    does.  Shorter vectors count as if filled with zeros.  Scores must fit 64 bits.

    Anchors meet all rows in blocks.  A pair of blocks gives only the best rows of each anchor,
    and Spark cuts these again before they are moved.
    """
    step = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double") * scale) < float("inf")), F.lit(False)))
    rows = staged(vectors.where(sound).groupBy(F.col("vec_id").cast("bigint").alias("vec_id"), anchor.alias("_anchor")).agg(
        F.min(F.struct(F.col("label").cast("bigint").alias("label"), "embedding")).alias("r"))
        .select("vec_id", "_anchor", "r.*").withColumn("parts", step).drop("embedding"), "sound-vectors")
    blocks = grouped_rows(rows.select("vec_id", "label", "parts"), CANDIDATES, "block")
    targets = grouped_rows(rows.where("_anchor").select("vec_id", "label", "parts"), ANCHORS, "target")
    n_blocks, n_targets = (t.agg(F.max(c)).first()[0] for t, c in ((blocks, "block"), (targets, "target")))

    def unpacked(row, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kind = np.int16 if getattr(row, f"small{side}") else np.float64
        return (np.frombuffer(getattr(row, f"ids{side}"), np.int64), np.frombuffer(getattr(row, f"labels{side}"), np.int64),
                np.frombuffer(getattr(row, f"parts{side}"), kind).reshape(-1, getattr(row, f"width{side}")))

    def padded(parts: np.ndarray, width: int) -> np.ndarray:
        return np.pad(parts, ((0, 0), (0, width - parts.shape[1])))

    def met(wanted: DataFrame) -> DataFrame:
        """Every pair of a target and a block, in a task of any number."""
        every = lambda last: F.explode(F.sequence(F.lit(0), F.lit(last or 0)))
        ahead = wanted.withColumnsRenamed({c: f"{c}_a" for c in blocks.columns if c != "block"}).withColumn("block", every(n_blocks))
        return ahead.join(blocks.withColumn("target", every(n_targets)), ["target", "block"])

    def near(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                (ids_a, labels_a, a), (ids, labels, b) = unpacked(row, "_a"), unpacked(row, "")
                width = max(a.shape[1], b.shape[1])
                for label in np.intersect1d(labels_a, labels):
                    own, others = np.flatnonzero(labels_a == label), np.flatnonzero(labels == label)
                    for at in range(0, len(own), SLICE):
                        mine = own[at:at + SLICE]
                        scores = packed_products(padded(a[mine], width), padded(b[others], width))
                        r, c = best_columns(scores, ids_a[mine][:, None] != ids[others][None, :], positives)
                        yield pd.DataFrame({"target": row.target, "anchor_id": ids_a[mine][r], "positive_id": ids[others][c],
                                            "positive_score": scores[r, c].astype(np.int64)})

    by_score = lambda key, kind: F.row_number().over(
        Window.partitionBy(*key).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id"))
    pairs = (met(targets).mapInPandas(near, "target int, anchor_id bigint, positive_id bigint, positive_score bigint")
             .withColumn("rank", by_score(["anchor_id"], "positive")).where(F.col("rank") <= positives))
    chosen = staged(pairs.groupBy("target").agg(
        *[F.collect_list(F.struct("anchor_id", "rank", "positive_id", "positive_score")).alias("chosen")]), "vector-positives")

    def far(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                (ids_a, labels_a, a), (ids, labels, b) = unpacked(row, "_a"), unpacked(row, "")
                width = max(a.shape[1], b.shape[1])
                b = padded(b, width)
                table = pd.DataFrame([tuple(p.values()) for p in row.chosen], columns=["anchor", "rank", "id", "score"])
                table["anchor"] = np.searchsorted(ids_a, table["anchor"])
                for at in range(0, len(ids_a), SLICE):
                    scores = packed_products(padded(a[at:at + SLICE], width), b)
                    other = labels_a[at:at + SLICE, None] != labels[None, :]
                    for _, p in table[(table["anchor"] >= at) & (table["anchor"] < at + SLICE)].groupby("rank"):
                        own, bound = p["anchor"].to_numpy() - at, p["score"].to_numpy()[:, None]
                        hard = (least_percent * bound <= 100 * scores[own]) & (100 * scores[own] <= most_percent * bound)
                        r, c = best_columns(scores[own], hard & other[own], negatives)
                        yield pd.DataFrame({"anchor_id": ids_a[at + own[r]], "positive_id": p["id"].to_numpy()[r],
                                            "positive_score": bound[r, 0], "negative_id": ids[c],
                                            "negative_score": scores[own[r], c].astype(np.int64)})

    found = met(targets.join(chosen, "target")).mapInPandas(
        far, "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    return (found.withColumn("rank", by_score(["anchor_id", "positive_id"], "negative")).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
