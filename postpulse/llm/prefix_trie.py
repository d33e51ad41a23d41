"""Shared beginnings of conversations as a tree, with totals of every subtree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.shared import GrowingTable, staged

# Turns of one conversation, or steps of one path, that a task sorts together.
BLOCK = 1_024
# Conversation ids that are joined into one text before they are hashed.
IDS_AT_ONCE = 4_096
EARLIER = (Window.unboundedPreceding, -1)


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position from 1, role, text) of ``turns`` (conv_id, turn, role, text).

    The order is by turn (null first), then role and text; null roles and texts become
    empty.  Rows without conv_id are left out and repeated rows are turns of their own.
    A very long conversation is spread over several tasks, which add up their counts.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("_row")]
    clean = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("_row"))
    dealt = staged(clean.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), "ordered-turns")
    counts = dealt.groupBy("conv_id", "_part").count()
    before = counts.select("conv_id", "_part", F.coalesce(
        F.sum("count").over(Window.partitionBy("conv_id").orderBy("_part").rowsBetween(*EARLIER)), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("conv_id", "_part").orderBy(*order[1:]))
    return (dealt.withColumn("_nth", within).join(before, ["conv_id", "_part"])
            .select("conv_id", (F.col("_nth") + F.col("_before")).alias("position"), "role", "text"))


# How totals of two neighbouring blocks become one.
JOINED = {F.sum: Column.__add__, F.bit_xor: Column.bitwiseXOR}


def running(rows: DataFrame, key: list[str], place: str, totals: dict[str, tuple], upwards: bool = False) -> DataFrame:
    """``rows`` with running totals along ``place`` within ``key``, of the row itself and earlier ones.

    ``totals`` gives each new column's aggregate (``F.sum`` or ``F.bit_xor``) and the column it takes.
    Each block of ``BLOCK`` places is sorted by itself, then gets what the blocks before it
    hold.  ``upwards`` starts at the greatest place.
    """
    rows = rows.withColumn("_block", F.floor(F.col(place) / BLOCK))
    by = (lambda c: F.col(c).desc()) if upwards else F.col
    inside = Window.partitionBy(*key, "_block").orderBy(by(place)).rowsBetween(Window.unboundedPreceding, 0)
    outside = Window.partitionBy(*key).orderBy(by("_block")).rowsBetween(*EARLIER)
    whole = rows.groupBy(*key, "_block").agg(*[total(c).alias(f"_{new}") for new, (total, c) in totals.items()])
    earlier = whole.select(*key, "_block", *[F.coalesce(total(f"_{new}").over(outside), F.lit(0)).alias(f"_{new}")
                                             for new, (total, _) in totals.items()])
    return (rows.withColumns({new: total(c).over(inside) for new, (total, c) in totals.items()})
            .join(earlier, [*key, "_block"])
            .withColumns({new: JOINED[total](F.col(new), F.col(f"_{new}")) for new, (total, _) in totals.items()})
            .drop("_block", *[f"_{new}" for new in totals]))


def prefixes(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: conv_id, depth, its name and its parent's, and lengths.

    A beginning of ``depth`` turns is named by the exclusive or of two 64-bit hashes of each turn
    with its position, so names grow along a conversation without its texts.  ``chars`` are
    the code points of the last text, ``chars_so_far`` those of all.
    """
    numbered = number_turns(turns)
    hashed = numbered.select(
        "conv_id", F.col("position").alias("depth"), F.length("text").cast("bigint").alias("chars"),
        *[F.xxhash64(F.lit(lane), "position", "role", "text").alias(f"_turn{lane}") for lane in (1, 2)])
    named = running(staged(hashed, "turn-hashes"), ["conv_id"], "depth", {
        "name1": (F.bit_xor, "_turn1"), "name2": (F.bit_xor, "_turn2"), "chars_so_far": (F.sum, "chars")})
    return named.select("conv_id", "depth", "name1", "name2", "chars", "chars_so_far",
                        *[F.col(f"name{k}").bitwiseXOR(F.col(f"_turn{k}")).alias(f"up{k}") for k in (1, 2)])


def ends_hash(ends: DataFrame, key: list[str]) -> DataFrame:
    """``key`` and ``ends_sha256``: the SHA-256 of each group's conv_ids, ascending and comma-joined.

    Ids are joined in bounded ranges first; one task then hashes the ranges of a group in
    order, keeping none of them.
    """
    ranges = ends.groupBy(*key, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("_range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, digest = None, None
        for part in parts:
            done = []
            for *row, ids in part[[*key, "ids"]].itertuples(index=False):
                if row == group:
                    digest.update(b"," + ids.encode())
                    continue
                if group is not None:
                    done.append((*group, digest.hexdigest()))
                group, digest = row, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*key, "ends_sha256"])
        if group is not None:
            yield pd.DataFrame([(*group, digest.hexdigest())], columns=[*key, "ends_sha256"])

    kinds = dict(ranges.dtypes)
    return (ranges.repartition(*key).sortWithinPartitions(*key, "_range")
            .mapInPandas(digests, ", ".join([f"{k} {kinds[k]}" for k in key] + ["ends_sha256 string"])))


def roll_up(steps: DataFrame, values: list[str]) -> DataFrame:
    """Subtree totals of ``values`` in a forest, by its centroid decomposition.

    ``steps``: conv_id and n_convs (together the vertex), up_conv and up_convs (its parent, null
    for a top), path_conv and path_convs (see below), depth, level and ``values``.  n_convs is the
    weight of the vertex's subtree.  A component of level k weighs at most 2^k; its vertices of
    over half that form one path from its top down to its centroid, and what hangs on this
    path are components of lower levels.  So levels are taken from the lowest on: totals of the
    components below are added to the path's vertices, then along the path from the centroid
    to the top.  Every vertex is treated once, in as many rounds as there are levels.
    """
    vertex, path = ["conv_id", "n_convs"], ["path_conv", "path_convs"]
    steps = staged(steps, "trie-steps", "level")
    levels = sorted(r["level"] for r in steps.select("level").distinct().collect())
    given, found = (GrowingTable(steps.sparkSession, name, ", ".join(f"{c} bigint" for c in columns)) for name, columns in (
        ("trie-given", [*vertex, *values, "level"]), ("trie-totals", [*vertex, *[f"all_{v}" for v in values]])))
    for level in levels:
        below = given.read().where(F.col("level") == level).groupBy(*vertex).agg(*[F.sum(v).alias(f"_{v}") for v in values])
        own = steps.where(F.col("level") == level).join(below, vertex, "left").withColumns(
            {v: F.col(v) + F.coalesce(f"_{v}", F.lit(0)) for v in values})
        totals = staged(running(own, path, "depth", {f"all_{v}": (F.sum, v) for v in values}, upwards=True), "trie-level")
        found.add(totals)
        tops = totals.where("conv_id = path_conv and n_convs = path_convs and up_conv is not null")
        given.add(tops.select(F.col("up_conv").alias("conv_id"), F.col("up_convs").alias("n_convs"),
                              *[F.col(f"all_{v}").alias(v) for v in values], weight_level("up_convs").cast("bigint").alias("level")))
    return found.read()


def weight_level(weight: str) -> Column:
    """The least k with ``weight`` <= 2^k."""
    return F.when(F.col(weight) <= 1, 0).otherwise(F.length(F.bin(F.col(weight) - 1))).cast("int")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings of conversations, ``turns`` (conv_id, turn, role, text).

    A node is a distinct sequence of the first ``depth`` turns (role and text), from the root with none;
    it is named by its smallest member ``conv_id`` and ``depth``.  Returns per node: conv_id, depth,
    parent_conv_id (null for the root), ``n_convs`` (conversations that begin so), ``n_children``,
    ``n_leaves`` (childless nodes of its subtree, itself included), ``saved_chars`` (code points that
    need not be stored again in its subtree: of each node's last text, once per further
    conversation) and ``ends_sha256`` (of the conversations that end here).

    ``conversations`` (conv_id) adds conversations without turns.  Turns are ordered as in
    ``number_turns``; other columns are ignored, and without conversations there is no node.
    """
    name, up = ["depth", "name1", "name2"], ["up1", "up2"]
    rows = staged(prefixes(turns), "trie-prefixes")
    last = rows.groupBy("conv_id").agg(F.max(F.struct(*name)).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        bare = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id is not null").distinct()
        last = last.unionByName(bare.join(last, "conv_id", "left_anti").select(
            "conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("name1"),
            F.lit(0).cast("bigint").alias("name2")))
    ends = staged(last, "trie-ends")
    zero = F.lit(0).cast("bigint")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *[zero.alias(c) for c in name], "conv_id", "n_convs", *[zero.alias(c) for c in (*up, "chars", "chars_so_far")])
    nodes = staged(rows.groupBy(*name).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.first(c).alias(c) for c in (*up, "chars", "chars_so_far")]).unionByName(root), "trie-nodes")

    parent_name = [(F.col("depth") - 1).alias("depth"), F.col("up1").alias("name1"), F.col("up2").alias("name2")]
    children = nodes.where("depth > 0").groupBy(*parent_name).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name1").alias("up1"), F.col("name2").alias("up2"),
                           F.col("conv_id").alias("up_conv"), F.col("n_convs").alias("up_convs"))
    linked = staged(nodes.join(children, name, "left").join(parents, ["depth", *up], "left")
                    .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("bigint")), "trie-linked")

    # Nodes in line with the same members are one step: they share conv_id and n_convs.
    step = ["conv_id", "n_convs"]
    top = F.min(F.struct("depth", "up_conv", "up_convs")).alias("top")
    steps = linked.groupBy(*step).agg(
        top, F.count_if(F.col("n_children") == 0).alias("leaves"), F.max("chars_so_far").alias("_to"),
        F.min(F.col("chars_so_far") - F.col("chars")).alias("_from")).select(
        *step, "top.*", "leaves", ((F.col("n_convs") - 1) * (F.col("_to") - F.col("_from"))).alias("saved"),
        F.col("_to").alias("chars_to"), weight_level("n_convs").alias("level"))
    # On its way from the root, a conversation enters each level at the top of a path.
    entered = (rows.select("conv_id", *name).unionByName(ends.select("conv_id", *[zero.alias(c) for c in name]))
               .join(nodes.select(*name, F.col("conv_id").alias("path_conv"), F.col("n_convs").alias("path_convs")), name)
               .groupBy("conv_id", weight_level("path_convs").alias("level"))
               .agg(F.min(F.struct("depth", "path_conv", "path_convs")).alias("entry"))
               .select("conv_id", "level", "entry.path_conv", "entry.path_convs"))
    steps = staged(steps.join(entered, ["conv_id", "level"]), "trie-paths")
    totals = roll_up(steps.drop("chars_to"), ["leaves", "saved"])
    rolled = steps.join(totals, step).select(
        *step, F.col("all_leaves").alias("n_leaves"), "chars_to", (F.col("all_saved") - F.col("saved")).alias("below"))
    saved = F.col("below") + (F.col("n_convs") - 1) * (F.col("chars_to") - F.col("chars_so_far") + F.col("chars"))
    return (linked.join(staged(rolled, "trie-rolled"), step).join(staged(ends_hash(ends, name), "trie-hashes"), name, "left")
            .select("conv_id", "depth", F.col("up_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                    saved.alias("saved_chars"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
