"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.shared import staged

# Most fingerprints in one BK-tree; a larger shard is split into several trees.
TREE_SIZE = 8_192
HASHES_AT_ONCE = 65_536


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text: a bit is set if over half the shingles' XXH64 set it.

    A-Z is lower-cased and words end at ASCII white space.  A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """``fingerprint`` of a text column as a signed 64-bit integer; null counts as empty."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words, seed) for t in texts), "<u8", len(texts))
        return pd.Series(found.view("<i8"))

    return of(F.coalesce(text, F.lit("")))


def tree_groups(prints: np.ndarray, in_tree: np.ndarray, radius: int) -> np.ndarray:
    """Group ``prints`` (uint64) that lie within ``radius`` bits of a print in the tree.

    The prints marked ``in_tree`` form a BK-tree: the first is the root, and each
    child holds all that lie at one distance from it.  All prints search the tree
    together; by the triangle inequality a search at distance d from a node follows
    only the edges from d - radius to d + radius.  Returns a group number per print.
    """
    group = np.arange(len(prints))
    visits = [(np.flatnonzero(in_tree), np.arange(len(prints)))]
    while visits:
        nodes, searches = visits.pop()
        if not len(nodes) or not len(searches):
            continue
        root, below = nodes[0], nodes[1:]
        away = np.bitwise_count(prints[searches] ^ prints[root]).astype(np.int16)
        met = np.unique(group[np.append(searches[away <= radius], root)])
        if len(met) > 1:
            group[np.isin(group, met[1:])] = met[0]
        edges = np.bitwise_count(prints[below] ^ prints[root]).astype(np.int16)
        for edge in np.unique(edges):
            visits.append((below[edges == edge], searches[np.abs(away - edge) <= radius]))
    return group


def link_fingerprints(prints: DataFrame, radius: int, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (src, dst) that connect distinct fingerprints within ``radius`` bits.

    ``prints`` has one column, ``fingerprint``, without repeats.  The 64 bits are cut
    into radius + 1 bands: two prints that differ in at most ``radius`` bits agree
    in one band, so each band value is a shard with BK-trees of its own.  A shard
    over ``tree_size`` is split into several trees, and all its prints visit each.
    The links of a tree connect its groups without listing all their pairs.
    """
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    bands = F.array(*[
        F.struct(F.lit(k).alias("band"),
                 F.shiftrightunsigned("fingerprint", low).bitwiseAND(
                     F.lit((1 << (high - low)) - 1 if high - low < 64 else -1)).alias("value"))
        for k, (low, high) in enumerate(zip(cuts, cuts[1:]))])
    rows = prints.select("fingerprint", F.explode(bands).alias("b")).select("fingerprint", "b.*")
    shards = staged(rows.groupBy("band", "value").count().where("count > 1"), "simhash-shards")
    trees = F.ceil(F.col("count") / tree_size).cast("int")
    searches = (rows.join(shards, ["band", "value"])
                .withColumn("tree", F.explode(F.sequence(F.lit(0), trees - 1)))
                .withColumn("in_tree", F.pmod(F.xxhash64("fingerprint"), trees) == F.col("tree")))
    total = shards.agg(F.sum(F.col("count") * trees)).first()[0] or 0
    tasks = 1 + total // tree_size
    key = ["band", "value", "tree"]

    def links(part: pd.DataFrame) -> pd.DataFrame:
        src, dst = [], []
        part = part.sort_values(key, kind="stable")
        codes = part[key].to_numpy()
        starts = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]).any(axis=1)))
        values = part["fingerprint"].to_numpy(dtype=np.int64)
        inside = part["in_tree"].to_numpy(dtype=bool)
        for a, b in zip(starts, np.append(starts[1:], len(part))):
            own = values[a:b]
            root = tree_groups(own.view(np.uint64), inside[a:b], radius)
            linked = root != np.arange(len(own))
            src.append(own[linked])
            dst.append(own[root[linked]])
        return pd.DataFrame({"src": np.concatenate(src), "dst": np.concatenate(dst)})

    # Dealt out by an explicit number, which adaptive execution leaves as it is: small rows, long searches.
    spread = min(tasks, 4 * prints.sparkSession.sparkContext.defaultParallelism)
    return (searches.withColumn("task", F.pmod(F.xxhash64(*key), F.lit(tasks))).repartition(int(spread), "task").groupBy("task")
            .applyInPandas(lambda part: links(part), "src bigint, dst bigint"))


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2,
                   seed: int = 42, tree_size: int = TREE_SIZE) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, ``fingerprint`` as 16 hex digits and
    ``component_id``, the smallest doc_id reachable over links between fingerprints
    that differ in at most ``max_distance`` bits.  Null and empty texts have
    fingerprint 0 and are linked like any other.  Repeated rows stay and share a
    group; a row without doc_id keeps null there and never names a group of others.

    Copies meet in one fingerprint before any comparison, so a group of equal texts
    costs one row, however large.
    """
    hashed = staged(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words, seed)
                                .alias("fingerprint")), "simhash-prints")
    distinct = staged(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                      "simhash-distinct")
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), max_distance, tree_size))
    rooted = staged(distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")),
                    "simhash-rooted")
    names = staged(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash-names")
    groups = staged(rooted.join(names, "root").select("fingerprint", "component_id"), "simhash-groups")
    return hashed.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
