"""Links between similar vectors, by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.shared import staged

# Intervals that one interval of the next higher level holds.
FAN = 8


def leading_directions(vectors: DataFrame, dims: int, sample: int = 5_000) -> np.ndarray:
    """The ``dims`` principal directions of about ``sample`` vectors, as columns.

    They only set how well the grid separates vectors; any directions give the same links.
    """
    share = min(1.0, sample / max(1, vectors.count()))
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1e6)).select("unit").toPandas()
    if not len(drawn):
        return np.zeros((0, dims))
    rows = [np.asarray(v) for v in drawn["unit"]]
    width = max(map(len, rows))
    rows = np.stack([np.pad(r, (0, width - len(r))) for r in rows])
    _, _, directions = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)
    return np.pad(directions[:dims].T, ((0, 0), (0, dims - len(directions[:dims]))))


def grid_blocks(vectors: DataFrame, directions: np.ndarray, cell: float, block_size: int) -> DataFrame:
    """Vectors in epsilon grid order, cut into blocks.

    ``vectors``: label, vec_id, copies, unit.  The order is by label, then by grid cell on
    each leading direction in turn.  A block holds up to ``block_size`` neighbours of one
    label in that order, and the bounds of their coordinates.
    """
    dims = directions.shape[1]

    @F.pandas_udf("array<double>")
    def projected(units: pd.Series) -> pd.Series:
        # A vector longer than the sampled ones counts with its first components: still no farther apart than in full.
        return pd.Series([np.asarray(u)[:len(directions)] @ directions[:len(u)] for u in units], dtype=object)

    placed = vectors.withColumn("at", projected("unit"))
    cells = [F.floor(F.col("at")[k] / cell).alias(f"cell{k}") for k in range(dims)]
    order = ["label", "width", *[f"cell{k}" for k in range(dims)], "vec_id"]
    ordered = staged(placed.select("*", F.size("unit").alias("width"), *cells), "grid-cells")

    def blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: pd.DataFrame | None = None
        for part in parts:
            held = part if held is None else pd.concat([held, part])
            while len(held) and (len(held) > block_size or (held["label"] != held["label"].iloc[0]).any()
                                 or (held["width"] != held["width"].iloc[0]).any()):
                same = (held["label"] == held["label"].iloc[0]) & (held["width"] == held["width"].iloc[0])
                size = min(block_size, int((~same).to_numpy().argmax()) if not same.all() else len(held))
                yield packed(held.iloc[:size])
                held = held.iloc[size:]
        if held is not None and len(held):
            yield packed(held)

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        at = np.stack(rows["at"].to_numpy())
        return pd.DataFrame({
            "label": rows["label"].iloc[:1].to_numpy(), "width": rows["width"].iloc[:1].to_numpy(),
            "cells": [rows.iloc[0][[f"cell{k}" for k in range(dims)]].to_numpy(np.int64)],
            "first_id": rows["vec_id"].iloc[:1].to_numpy(),
            "low": [at.min(axis=0)], "high": [at.max(axis=0)],
            "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()],
            "copies": [rows["copies"].to_numpy(np.int64).tobytes()],
            "units": [np.stack(rows["unit"].to_numpy()).astype(np.float64).tobytes()]})

    return staged(
        ordered.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
            blocks, "label int, width int, cells array<bigint>, first_id bigint, low array<double>, high array<double>, "
                    "ids binary, copies binary, units binary"), "grid-blocks")


def close_blocks(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs (label, width, a, b) of blocks whose bounds are at most ``reach`` apart, a <= b.

    ``blocks``: label, width, block (number in grid order), low, high.  Starts with whole
    sequences and splits both intervals of a pair into ``FAN`` parts each time; pairs
    that are provably farther apart go before they are split.
    """
    group = ["label", "width"]
    levels = [blocks.select(*group, "block", "low", "high")]
    while levels[-1].agg(F.max("block")).first()[0]:
        dims = len(levels[-1].first()["low"])
        bounds = [F.array(*[f(F.col(side)[k]) for k in range(dims)]).alias(side)
                  for side, f in (("low", F.min), ("high", F.max))]
        levels.append(staged(levels[-1].groupBy(*group, F.floor(F.col("block") / FAN).alias("block")).agg(*bounds),
                             "grid-intervals"))
    pairs = levels.pop().select(*group, F.col("block").alias("a"), F.col("block").alias("b"))
    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    while levels:
        level = levels.pop()
        for side in "ab":
            parts = level.select(*group, F.floor(F.col("block") / FAN).alias(side), F.col("block").alias(f"part_{side}"),
                                 F.col("low").alias(f"low_{side}"), F.col("high").alias(f"high_{side}"))
            pairs = pairs.join(parts, [*group, side])
        pairs = staged(pairs.where((F.col("part_a") <= F.col("part_b")) & (apart <= reach * reach))
                       .select(*group, F.col("part_a").alias("a"), F.col("part_b").alias("b")), "grid-pairs")
    return pairs


def block_links(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], same: bool, min_cosine: float) -> pd.DataFrame:
    """Links between two blocks (ids, copies, units): per vector, how many, and one link that
    keeps what hangs together together."""
    linked = a[2] @ b[2].T >= min_cosine
    if same:
        np.fill_diagonal(linked, False)
    rows, columns = linked.any(axis=1), linked.any(axis=0)
    ids = [np.concatenate([a[0][rows]] if same else [a[0][rows], b[0][columns]])]
    counts = [linked[rows] @ b[1]] + ([] if same else [linked[:, columns].T @ a[1]])
    inner, near_a, near_b = linked[np.ix_(rows, columns)], a[0][rows].copy(), b[0][columns].copy()
    while inner.size:
        before = near_a.copy(), near_b.copy()
        top = np.iinfo(np.int64).max
        near_a = np.minimum(near_a, np.where(inner, near_b, top).min(axis=1))
        near_b = np.minimum(near_b, np.where(inner, near_a[:, None], top).min(axis=0))
        if np.array_equal(before[0], near_a) and np.array_equal(before[1], near_b):
            break
    return pd.DataFrame({"vec_id": ids[0], "links": np.concatenate(counts).astype(np.int64),
                         "near": near_a if same else np.concatenate([near_a, near_b])})


def similar_vectors(vectors: DataFrame, min_cosine: float = 0.93, dims: int = 4, block_size: int = 1_024) -> DataFrame:
    """Links and groups among ``vectors`` (vec_id, embedding, label).

    Vectors with equal labels and a cosine of ``min_cosine`` or more are linked.  Returns
    one row per input row: vec_id, ``n_links`` (other rows linked to it), ``component_id``
    (smallest vec_id reachable over links) and ``kept`` (whether that is itself).  Rows with
    a null label, or a vector that is null, empty, zero or holds null or non-finite
    numbers, are linked to nothing; so are vectors of different length.  A vec_id names
    one vector: repeated rows are linked to each other, and different vectors under one
    vec_id have their links added up.

    Equal vectors are one before the join and counted by their number.  The others are
    sorted in epsilon grid order, and only blocks of neighbours whose bounds are within
    reach meet.  A pair of blocks gives sums and one link per vector, never its pairs.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    size = F.sqrt(F.aggregate(numbers, F.lit(0.0), lambda total, x: total + x * x))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("int").alias("label"),
                          "embedding", size.alias("size"))
    sound = F.coalesce((F.size("embedding") > 0) & (F.col("size") > 0) & ~F.isnan("size")
                       & (F.col("size") < float("inf")) & F.col("label").isNotNull()
                       & F.col("vec_id").isNotNull(), F.lit(False))
    same = ["label", "embedding"]
    distinct = staged(rows.where(sound).groupBy(*same)
                      .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("size").alias("size")),
                      "vector-distinct")
    units = distinct.select("label", F.col("first_id").alias("vec_id"), "copies",
                            F.transform("embedding", lambda x: x.cast("double") / F.col("size")).alias("unit"))
    reach = float(np.sqrt(max(0.0, 2 - 2 * min_cosine))) * (1 + 1e-9) + 1e-9
    blocks = grid_blocks(units, leading_directions(units, dims), max(reach, 1e-6), block_size)
    in_order = Window.partitionBy("label", "width").orderBy("cells", "first_id")
    numbered = staged(blocks.select("label", "width", "cells", "first_id", "low", "high")
                      .withColumn("block", F.row_number().over(in_order) - 1), "grid-numbers")
    pairs = close_blocks(numbered, reach)
    held = blocks.join(numbered.select("label", "width", "first_id", "block"), ["label", "width", "first_id"])
    for side in "ab":
        pairs = pairs.join(held.select("label", "width", F.col("block").alias(side),
                                       *[F.col(c).alias(f"{c}_{side}") for c in ("ids", "copies", "units")]),
                           ["label", "width", side])

    def joined(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                a, b = ((np.frombuffer(ids, np.int64), np.frombuffer(copies, np.int64),
                         np.frombuffer(unit, np.float64).reshape(-1, row.width))
                        for ids, copies, unit in ((row.ids_a, row.copies_a, row.units_a),
                                                  (row.ids_b, row.copies_b, row.units_b)))
                yield block_links(a, b, row.a == row.b, min_cosine)

    found = staged(pairs.repartition(F.xxhash64("label", "a", "b"))
                   .mapInPandas(joined, "vec_id bigint, links bigint, near bigint"), "vector-links")
    roots = connected_components(found.select(F.col("vec_id").alias("src"), F.col("near").alias("dst")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    rooted = staged(distinct.select(*same, F.col("first_id").alias("vec_id"), "copies")
                    .join(links, "vec_id", "left")
                    .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
                    .select(*same, "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("root", "vec_id").alias("root")), "vector-rooted")
    names = rooted.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    groups = staged(rooted.join(names, "root").select(*same, "n_links", "component_id"), "vector-groups")
    alone = (rows.where(~sound).select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                       F.col("vec_id").alias("component_id")))
    together = rows.where(sound).join(groups, same).select("vec_id", "n_links", "component_id")
    return together.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
