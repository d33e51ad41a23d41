"""Shared building blocks: a skew-safe as-of join and a distributed running total.

Both split the time axis into buckets so that no window partition holds a whole
hot key: a post that owns a third of all rows is still cut into one partition
per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LEFT, _RIGHT = 1, 0


def _bucket(ts: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def asof_latest(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
                right_time: str, tiebreak: list[str], values: list[str],
                lookback_seconds: int | None = None, bucket_seconds: int = 3_600,
                match: str = "match") -> DataFrame:
    """For every left row, the newest right row with the same keys whose time is
    at or before the left time (and, with ``lookback_seconds``, not older than
    that).  Newest means greatest ``(right_time, *tiebreak)``.  Returns the left
    rows with a struct column ``match`` of ``[right_time, *tiebreak, *values]``,
    null when there is no such row.  Left rows are never dropped or repeated.

    Rows are matched inside (keys, time bucket) partitions; a left row with no
    right row earlier in its own bucket takes the newest right row of the
    latest earlier bucket, carried forward over a table with one row per
    (keys, bucket).  A lookback is a filter on the match: the newest row at or
    before t lies in [t - lookback, t] exactly when any row does.  So buckets
    stay small (an hour by default) whatever the lookback, and a hot key is
    cut into one window partition per hour.
    """
    payload = list(dict.fromkeys([right_time, *tiebreak, *values]))
    lcols = left.columns
    rt = F.col("__t")
    r = right.select(*[F.col(k) for k in keys], F.col(right_time).alias("__t"),
                     F.struct(*[F.col(c) for c in payload]).alias("__r"),
                     *[F.col(c).alias(f"__tb{i}") for i, c in enumerate(tiebreak)])
    r = r.withColumn("__b", _bucket(rt, bucket_seconds))
    l = left.select(*[F.col(c) for c in lcols], F.col(left_time).alias("__t"))
    l = l.withColumn("__b", _bucket(rt, bucket_seconds)).withColumn("__lid", F.lit(True))

    rows = l.unionByName(r.withColumn("__lid", F.lit(False)), allowMissingColumns=True)
    order = [F.col("__t"), F.col("__lid").cast("int"), *[F.col(f"__tb{i}") for i in range(len(tiebreak))]]
    w = (Window.partitionBy(*keys, "__b").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("__m", F.last("__r", ignorenulls=True).over(w))
    found = rows.where(F.col("__lid"))

    # Carry each bucket's newest right row to later buckets.
    newest = r.groupBy(*keys, "__b").agg(
        F.max_by("__r", F.struct(F.col("__t"), *[F.col(f"__tb{i}") for i in range(len(tiebreak))])).alias("__c"))
    missing = found.where(F.col("__m").isNull()).select(*keys, "__b").distinct()
    carry_rows = newest.withColumn("__q", F.lit(False)).unionByName(
        missing.withColumn("__q", F.lit(True)), allowMissingColumns=True)
    wk = Window.partitionBy(*keys) if keys else Window.partitionBy()
    # Within a bucket the query row sorts first, so only earlier buckets are carried.
    wc = wk.orderBy("__b", (~F.col("__q")).cast("int")).rowsBetween(Window.unboundedPreceding, -1)
    carried = (carry_rows.withColumn("__carry", F.last("__c", ignorenulls=True).over(wc))
               .where(F.col("__q")).select(*keys, "__b", "__carry"))
    done = found.where(F.col("__m").isNotNull()).select(*lcols, "__t", F.col("__m").alias(match))
    todo = (found.where(F.col("__m").isNull()).drop("__m")
            .join(carried, [*keys, "__b"], "left")
            .select(*lcols, "__t", F.col("__carry").alias(match)))
    out = done.unionByName(todo)
    if lookback_seconds is not None:
        oldest = F.col("__t") - F.make_dt_interval(secs=F.lit(lookback_seconds))
        out = out.withColumn(match, F.when(F.col(match)[right_time] >= oldest, F.col(match)))
    return out.select(*lcols, match)


def running_total_at(events: DataFrame, points: DataFrame, time: str, delta: str,
                     bucket_seconds: int = 60, total: str = "running_total") -> DataFrame:
    """For every point, the sum of ``delta`` over events with time at or before
    the point's time.  A prefix sum computed per bucket, plus the totals of all
    earlier buckets (a table with one row per bucket, so its size follows the
    time span, not the data; a bucket of a minute keeps each sort small)."""
    ev = events.select(F.col(time).alias("__t"), F.col(delta).cast("bigint").alias("__d"))
    ev = ev.withColumn("__b", _bucket(F.col("__t"), bucket_seconds))
    pcols = points.columns
    pt = points.withColumn("__t", F.col(time)).withColumn("__b", _bucket(F.col("__t"), bucket_seconds))
    per_bucket = (ev.select("__b", F.col("__d").alias("__bs"))
                  .unionByName(pt.select("__b").distinct().withColumn("__bs", F.lit(0).cast("bigint")))
                  .groupBy("__b").agg(F.sum("__bs").alias("__bs")))
    before = (per_bucket.withColumn(
        "__before", F.coalesce(F.sum("__bs").over(
            Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .select("__b", "__before"))
    rows = ev.withColumn("__p", F.lit(False)).unionByName(pt.withColumn("__p", F.lit(True)),
                                                         allowMissingColumns=True)
    w = (Window.partitionBy("__b").orderBy("__t", F.col("__p").cast("int"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("__in", F.coalesce(F.sum(F.coalesce("__d", F.lit(0))).over(w), F.lit(0)))
    out = (rows.where(F.col("__p")).join(before, "__b", "left")
           .withColumn(total, F.col("__in") + F.coalesce("__before", F.lit(0))))
    return out.select(*pcols, total)
