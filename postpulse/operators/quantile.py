"""Exact nearest-rank quantiles per group, without sorting a hot group in one task.

Rows are counted per (group, value) first, with map-side combine, so a group that
holds a third of all rows is spread over every task.  The counts are summed in
bins that keep the order of the values; running totals over a group's bins find
the bin that holds the wanted rank, and running totals over the values of that one
bin find the value.  Three aggregations, whatever the size of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_target(n: Column, percent: int) -> Column:
    """1-based rank ceil(percent / 100 * n), in integer arithmetic."""
    return ((n * percent + 99) / 100).cast("bigint")


def _bin(x: Column) -> Column:
    """A bin number that never falls as ``x`` grows; above a millionth, bins are 0.1% wide."""
    number = F.floor(F.signum(x) * F.log1p(F.abs(x) * 1e6) * 1000)
    return F.when(F.isnan(x), F.lit(2**63 - 1)).otherwise(number)


def _holding_rank(counts: DataFrame, keys: list[str], order: str, rank: Column) -> DataFrame:
    """The row of each group where the running total of ``__c`` reaches ``rank``, with the total ``__before`` it."""
    running = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = counts.withColumn("__before", F.sum("__c").over(running) - F.col("__c"))
    return before.where((F.col("__before") < rank) & (rank <= F.col("__before") + F.col("__c")))


def nearest_rank(df: DataFrame, keys: list[str], value: str, percent: int = 95, output: str = "quantile") -> DataFrame:
    """Per group of ``keys``: the row count ``n`` and the ``value`` at 1-based
    rank ceil(percent / 100 * n) of the group's non-null values, sorted
    ascending (NaN last).  Returns keys, ``n`` (count of non-null values) and
    ``output``; key columns are expected to be non-null."""
    values = df.select(*keys, F.col(value).cast("double").alias("__x")).where(F.col("__x").isNotNull())
    counts = values.groupBy(*keys, "__x").agg(F.count(F.lit(1)).alias("__c")).withColumn("__bin", _bin(F.col("__x")))
    bins = (counts.groupBy(*keys, "__bin").agg(F.sum("__c").alias("__c"))
            .withColumn("n", F.sum("__c").over(Window.partitionBy(*keys))))
    target = nearest_rank_target(F.col("n"), percent)
    hit = (_holding_rank(bins, keys, "__bin", target)
           .select(*keys, "__bin", "n", (target - F.col("__before")).alias("__rank")))
    inside = counts.join(hit, [*keys, "__bin"])
    return _holding_rank(inside, keys, "__x", F.col("__rank")).select(*keys, "n", F.col("__x").alias(output))
