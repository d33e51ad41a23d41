"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.shared import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph ``edges`` (src, dst: bigint).

    Returns (node, root): one row per node that has an edge to another node; nodes
    of one component share ``root``, which is one of them.  Loops, repeated edges
    and null ends are ignored; an empty table gives an empty result.

    Every round, each node joins the neighbour that comes first in a random order
    (a hash of the id) and the graph is contracted to the chosen nodes, so a
    constant share of the nodes goes in each round, on long chains too.  Rounds are
    written to the shared folder.  Minima combine before the shuffle, and the
    joins on a hot node can be split.
    """
    def proper(e: DataFrame) -> DataFrame:
        return (e.where("src <> dst")
                .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
                .distinct())

    live = staged(proper(edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint"))),
                  "component-edges")
    rounds: list[DataFrame] = []
    while not live.isEmpty():
        both = live.union(live.select("dst", "src"))
        first = F.min(F.struct(F.xxhash64("dst").alias("order"), F.col("dst").alias("node")))
        own = F.struct(F.xxhash64("src").alias("order"), F.col("src").alias("node"))
        chosen = staged(both.groupBy("src").agg(first.alias("near"))
                        .select(F.col("src").alias("node"), F.least(own, "near")["node"].alias("root")),
                        "component-round")
        rounds.append(chosen)
        live = staged(proper(
            live.join(chosen.select(F.col("node").alias("src"), F.col("root").alias("a")), "src")
            .join(chosen.select(F.col("node").alias("dst"), F.col("root").alias("b")), "dst")
            .select(F.col("a").alias("src"), F.col("b").alias("dst"))), "component-edges")
    if not rounds:
        return live.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("last"))
        found = (rounds.pop().join(later, "root", "left")
                 .select("node", F.coalesce("last", "root").alias("root")))
    return staged(found, "components")
