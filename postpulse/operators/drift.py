"""Data drift of the monitored columns, each current batch against a baseline.

Everything reduces to value counts first (the columns are integers or
4-decimal scores), so windows run over distinct values, not rows.  Each value
of a batch looks up the baseline's counts there, and the statistics are computed
exactly in Spark: the KS gap in integers, the Wasserstein area, chi-square,
Jensen-Shannon and the z-test counts.  Only the p-values, on one row per
(batch, feature), run in a pandas UDF.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions import stats

FEATURES = ["score", "num_comments", "sentiment_score"]
BASELINE_ID = -1
P_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1
SMALL_BASELINE = 1000
# Parts that a feature's values are cut into, so that no task sorts all of them.
SLICES = 1_024

DETAIL_TYPE = T.MapType(T.StringType(), T.StructType([
    T.StructField("drifted", T.BooleanType()), T.StructField("drift_score", T.DoubleType())]))


def drift_samples(scored: DataFrame, batch_times: DataFrame | None = None, baseline_end: datetime | None = None,
                  features: list[str] = FEATURES) -> DataFrame:
    """(batch_id, feature, value) for every non-null, non-NaN monitored value;
    with ``batch_times`` and ``baseline_end``, rows of batches timed before
    ``baseline_end`` carry batch_id -1 (the pooled baseline)."""
    rows = scored
    bid = F.col("batch_id")
    if baseline_end is not None:
        rows = scored.join(batch_times.select("batch_id", "batch_time"), "batch_id")
        bid = F.when(F.col("batch_time") < F.lit(baseline_end), F.lit(BASELINE_ID).cast("bigint")).otherwise(bid)
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                 for f in features]))
    long = rows.select(bid.alias("batch_id"), values.alias("fv")).select("batch_id", "fv.feature", "fv.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def drift_profile(samples: DataFrame) -> DataFrame:
    return samples.groupBy("batch_id", "feature", "value").agg(F.count(F.lit(1)).alias("rows"))


def _monitored(profile: DataFrame) -> DataFrame:
    """One row per feature that has a baseline: its size and moments, and the range of all values."""
    based = F.col("batch_id") == BASELINE_ID
    rows = F.when(based, F.col("rows"))
    sizes = profile.groupBy("feature").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.sum(rows).alias("n"),
        (F.sum(rows * F.col("value")) / F.sum(rows)).alias("mean"), F.count(rows).alias("base_k"),
        F.min(F.when(based, F.struct("value", "rows")))["rows"].alias("base_min_rows")).where("n > 0")
    spread = (profile.where(based).join(F.broadcast(sizes.select("feature", "mean")), "feature").groupBy("feature")
              .agg(F.sqrt(F.sum(F.col("rows") * (F.col("value") - F.col("mean")) ** 2) / F.sum("rows"))
                   .alias("base_std")))
    return sizes.drop("mean").join(F.broadcast(spread), "feature")


def _slice(at, low, high):
    """The slice of a feature's axis from ``low`` to ``high`` that ``at`` lies in."""
    return F.coalesce(F.width_bucket(at.cast("double"), low.cast("double"), high.cast("double"), F.lit(SLICES)),
                      F.lit(0)).alias("slice")


def _earlier_slices():
    return Window.partitionBy("feature").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)


def _baseline_at_values(profile: DataFrame, monitored: DataFrame) -> DataFrame:
    """What the baseline holds at and below each distinct value of a feature.

    ``ref_at`` baseline rows have the value; ``ref_lt`` rows have a smaller one, and
    ``sum_lt`` is the sum of those.  Running totals are taken inside slices of the value
    axis and added to the totals of earlier slices."""
    ref = F.when(F.col("batch_id") == BASELINE_ID, F.col("rows")).otherwise(F.lit(0))
    values = (profile.groupBy("feature", "value").agg(F.sum(ref).alias("ref_at"))
              .join(F.broadcast(monitored), "feature")
              .select("*", _slice(F.col("value"), F.col("low"), F.col("high"))))
    total = F.col("ref_at") * F.col("value")
    before = (values.groupBy("feature", "slice").agg(F.sum("ref_at").alias("rows"), F.sum(total).alias("total"))
              .select("feature", "slice", F.sum("rows").over(_earlier_slices()).alias("rows_before"),
                      F.sum("total").over(_earlier_slices()).alias("total_before")))
    smaller = (Window.partitionBy("feature", "slice").orderBy("value")
               .rowsBetween(Window.unboundedPreceding, -1))

    def running(column, earlier: str):
        return F.coalesce(F.sum(column).over(smaller), F.lit(0)) + F.coalesce(earlier, F.lit(0))

    return (values.join(F.broadcast(before), ["feature", "slice"])
            .withColumn("ref_lt", running(F.col("ref_at"), "rows_before"))
            .withColumn("sum_lt", running(total, "total_before"))
            .drop("slice", "rows_before", "total_before", "low", "high"))


def _baseline_at_ranks(ranks: DataFrame, values: DataFrame) -> DataFrame:
    """The baseline value at each (feature, rank) of the sorted baseline, ranks from 1.

    It is the last value with fewer than ``rank`` rows below it, taken from the rank's own
    slice of the baseline or else from the nearest earlier one."""
    marks = values.where("ref_at > 0").select(
        "feature", "n", F.col("ref_lt").alias("at"), F.struct("value", "ref_lt", "sum_lt").alias("hit"))
    rows = (marks.unionByName(ranks.withColumn("at", F.col("rank") - 1), allowMissingColumns=True)
            .select("*", _slice(F.col("at"), F.lit(0), F.col("n"))))
    before = (rows.groupBy("feature", "slice").agg(F.max("hit").alias("hit"))
              .select("feature", "slice", F.last("hit", ignorenulls=True).over(_earlier_slices()).alias("earlier")))
    up_to = (Window.partitionBy("feature", "slice").orderBy("at", F.col("rank").asc_nulls_first())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("hit", F.last("hit", ignorenulls=True).over(up_to)).where("rank is not null")
            .join(F.broadcast(before), ["feature", "slice"])
            .select("feature", "rank", F.coalesce("hit", "earlier").alias("hit")))


def pair_statistics(profile: DataFrame, distance: bool = True,
                    store: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """One row per (current batch, feature) with values on both sides: sizes,
    distinct values, and the exact statistics of every test.  ``distance=False`` leaves
    the Wasserstein area null and saves the look-ups that only it needs.

    Each value of a batch looks up what the baseline holds there; the statistics are
    sums and maxima over the batch's own values, so batches are never paired with all
    baseline values.  ``profile`` is read several times: pass a stored one.  So are tables
    made from it, which ``store`` can persist or write, so that they are computed once.

    Between two neighbouring values of a batch its distribution function is constant,
    and the baseline's crosses that level at the baseline value of the same rank.  The
    area between the two follows from the baseline's integral at the ends and there."""
    values = store(_baseline_at_values(profile, store(_monitored(profile))))
    part = Window.partitionBy("batch_id", "feature")
    ordered = part.orderBy("value")
    value, n, m, c = F.col("value"), F.col("n"), F.col("m"), F.col("rows")
    ref_at, ref_lt, ccum = F.col("ref_at"), F.col("ref_lt"), F.col("ccum")
    cur = (profile.where(F.col("batch_id") != BASELINE_ID).join(values, ["feature", "value"])
           .withColumn("below", (value * ref_lt - F.col("sum_lt")) / n)
           .withColumn("m", F.sum("rows").over(part))
           .withColumn("ccum", F.sum("rows").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
           .withColumn("next_value", F.lead("value").over(ordered))
           .withColumn("next_below", F.lead("below").over(ordered))
           .withColumn("first", F.row_number().over(ordered) == 1)
           .withColumn("rank", F.expr("(ccum * n + m - 1) div m")))
    if distance:
        cur = store(cur)
        found = _baseline_at_ranks(cur.select("feature", "n", "rank").distinct(), values)
        cur = cur.join(found, ["feature", "rank"])

    level = F.col("hit.value")
    level_below = (level * F.col("hit.ref_lt") - F.col("hit.sum_lt")) / n
    end = F.coalesce("next_value", F.greatest(value, level))
    end_below = F.coalesce("next_below", F.when(level > value, level_below).otherwise(F.col("below")))
    cross = F.least(F.greatest(level, value), end)
    cross_below = F.when(level <= value, F.col("below")).when(level >= end, end_below).otherwise(level_below)
    area = F.greatest(F.lit(0.0), ccum / m * (2 * cross - value - end) + F.col("below") + end_below - 2 * cross_below)

    gap = F.greatest(F.abs((ref_lt + ref_at) * m - ccum * n), F.abs(ref_lt * m - (ccum - c) * n))
    expected = ref_at * m / n
    p, q = ref_at / n, c / m
    js = F.when(p > 0, 0.5 * p * F.log(p / ((p + q) / 2))).otherwise(F.lit(0.0)) + 0.5 * q * F.log(q / ((p + q) / 2))
    unmet = F.lit(1.0) - F.sum(ref_at) / F.first(n)
    smallest = F.col("first") & (ref_lt == 0)
    return cur.groupBy("batch_id", "feature").agg(
        F.first(n).alias("n"), F.first(m).alias("m"),
        (F.first("base_k") + F.sum((ref_at == 0).cast("long"))).alias("k"),
        F.max(gap).alias("ks_gap"),
        (F.sum(area) + F.max(F.when(F.col("first"), F.col("below"))) if distance
         else F.first(F.lit(None).cast("double"))).alias("wasserstein"),
        (F.sum(F.when(ref_at > 0, (c - expected) ** 2 / expected).otherwise(F.lit(0.0)))
         + F.first(m) * unmet).alias("chi_stat"),
        F.max(ref_at == 0).alias("unseen"),
        F.sqrt(F.greatest(F.lit(0.0), F.sum(js) + 0.5 * math.log(2.0) * unmet)).alias("js_distance"),
        F.max(F.when(smallest, ref_at).when(F.col("first"), F.col("base_min_rows"))).alias("x1"),
        F.max(F.when(smallest, c).when(F.col("first"), F.lit(0))).alias("x2"),
        F.first("base_std").alias("base_std"))


@F.pandas_udf(T.DoubleType())
def _ks_p(n: pd.Series, m: pd.Series, gap: pd.Series, needed: pd.Series) -> pd.Series:
    return pd.Series([stats.ks_pvalue(int(h), int(a), int(b)) if need else None
                      for a, b, h, need in zip(n, m, gap, needed)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def _chi_p(k: pd.Series, stat: pd.Series, unseen: pd.Series, needed: pd.Series) -> pd.Series:
    out = []
    for kk, cs, un, need in zip(k, stat, unseen, needed):
        if not need:
            out.append(None)
        elif int(kk) <= 1:
            out.append(1.0)
        elif bool(un):
            out.append(0.0)
        else:
            out.append(stats.chi2_sf(float(cs), int(kk) - 1))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def _normal_p(z: pd.Series, needed: pd.Series) -> pd.Series:
    return pd.Series([stats.normal_two_sided(float(v)) if need else None for v, need in zip(z, needed)],
                     dtype="float64")


def choose_test() -> "F.Column":
    """The test a column gets: by baseline size n and distinct values k."""
    small = F.col("n") <= SMALL_BASELINE
    return (F.when(small & (F.col("k") > 5), F.lit("ks"))
            .when(small & (F.col("k") >= 3), F.lit("chi_square"))
            .when(small, F.lit("z"))
            .when(F.col("k") > 5, F.lit("wasserstein"))
            .otherwise(F.lit("jensen_shannon")))


def drift_tests(profile: DataFrame, which: tuple[str, ...] = ("ks", "chi_square", "z"),
                only_chosen: bool = False, distance: bool = True,
                store: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """Every test's result per (current batch, feature).  Without ``distance`` there is no
    Wasserstein distance; a baseline of up to ``SMALL_BASELINE`` rows never chooses it.
    ``store`` keeps intermediate tables (see ``pair_statistics``).

    p-values are computed for the tests in ``which`` only (and, with
    ``only_chosen``, only where that test is the column's chosen one).  The
    one-row-per-pair table is spread over the cores first, because these rows
    are few but CPU-heavy and adaptive execution would otherwise pack them
    into a single task."""
    s = pair_statistics(profile, distance, store).withColumn("test", choose_test())
    slots = max(2, s.sparkSession.sparkContext.defaultParallelism * 2)
    s = s.repartition(slots, "batch_id", "feature")

    def need(name: str):
        if name not in which:
            return F.lit(False)
        return (F.col("test") == name) if only_chosen else F.lit(True)

    pooled = (F.col("x1") + F.col("x2")) / (F.col("n") + F.col("m"))
    var = pooled * (1 - pooled) * (F.lit(1.0) / F.col("n") + F.lit(1.0) / F.col("m"))
    z = F.when(var > 0, (F.col("x1") / F.col("n") - F.col("x2") / F.col("m")) / F.sqrt(var)).otherwise(F.lit(0.0))
    s = s.withColumn("z", z)
    return s.select(
        "batch_id", "feature", "n", "m", "k", "test",
        (F.col("ks_gap") / (F.col("n") * F.col("m"))).alias("ks_statistic"),
        _ks_p("n", "m", "ks_gap", need("ks")).alias("ks_p"),
        F.when(F.col("k") == 1, F.lit(0.0)).when(F.col("unseen"), F.lit(None).cast("double"))
        .otherwise(F.col("chi_stat")).alias("chi_statistic"),
        _chi_p("k", F.coalesce("chi_stat", F.lit(0.0)), "unseen", need("chi_square")).alias("chi_p"),
        "z",
        F.when(var > 0, _normal_p("z", need("z"))).when(need("z"), F.lit(1.0)).alias("z_p"),
        F.col("wasserstein"),
        (F.col("wasserstein") / F.greatest(F.coalesce("base_std", F.lit(0.0)), F.lit(0.001))).alias("wasserstein_normed"),
        "js_distance")


def ks(tests: DataFrame) -> DataFrame:
    return tests.select("batch_id", "feature", F.col("ks_statistic").alias("statistic"), F.col("ks_p").alias("p_value"),
                        (F.col("ks_p") < P_THRESHOLD).alias("drifted"))


def chi_square(tests: DataFrame) -> DataFrame:
    return tests.select("batch_id", "feature", "k", F.col("chi_statistic").alias("statistic"),
                        F.col("chi_p").alias("p_value"), (F.col("chi_p") < P_THRESHOLD).alias("drifted"))


def z_test(tests: DataFrame) -> DataFrame:
    return tests.select("batch_id", "feature", "k", "z", F.col("z_p").alias("p_value"),
                        (F.col("z_p") < P_THRESHOLD).alias("drifted"))


def wasserstein(tests: DataFrame) -> DataFrame:
    return tests.select("batch_id", "feature", F.col("wasserstein").alias("distance"),
                        F.col("wasserstein_normed").alias("normed"),
                        (F.col("wasserstein_normed") >= DISTANCE_THRESHOLD).alias("drifted"))


def jensen_shannon(tests: DataFrame) -> DataFrame:
    return tests.select("batch_id", "feature", F.col("js_distance").alias("distance"),
                        (F.col("js_distance") >= DISTANCE_THRESHOLD).alias("drifted"))


def feature_drift(tests: DataFrame) -> DataFrame:
    """The chosen test's score and verdict per (current batch, feature); pass
    ``drift_tests(profile, only_chosen=True)``."""
    test = F.col("test")
    score = (F.when(test == "ks", F.col("ks_p")).when(test == "chi_square", F.col("chi_p"))
             .when(test == "z", F.col("z_p")).when(test == "wasserstein", F.col("wasserstein_normed"))
             .otherwise(F.col("js_distance")))
    drifted = F.when(test.isin("ks", "chi_square", "z"), score < P_THRESHOLD).otherwise(score >= DISTANCE_THRESHOLD)
    return tests.select("batch_id", "feature", "test", score.alias("drift_score"),
                        drifted.alias("drifted"), drifted.cast("int").alias("drifted_int"))


def dataset_drift(per_feature: DataFrame, batches: DataFrame) -> DataFrame:
    """Per current batch: share of drifted columns, verdict (share > 0.5) and details."""
    agg = per_feature.groupBy("batch_id").agg(
        F.avg(F.col("drifted").cast("double")).alias("drift_share"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct(
            "feature", F.struct("drifted", "drift_score"))))).alias("details"))
    out = batches.select("batch_id").distinct().join(agg, "batch_id", "left")
    share = F.coalesce("drift_share", F.lit(0.0))
    return out.select("batch_id", share.alias("drift_share"), (share > 0.5).alias("dataset_drift"),
                      F.coalesce("details", F.create_map().cast(DETAIL_TYPE)).alias("details"))
