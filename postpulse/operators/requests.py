"""API request metrics over the request log: counters, latency histogram and
the dashboard series (rate and p95 latency)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.quantile import nearest_rank

METRICS_PATH = "/metrics"
# Default latency histogram bounds of the Prometheus client, in seconds, as exported.
LATENCY_BOUNDS = ["0.005", "0.01", "0.025", "0.05", "0.075", "0.1", "0.25", "0.5", "0.75",
                  "1.0", "2.5", "5.0", "7.5", "10.0"]
INF = "+Inf"


def served_requests(log: DataFrame) -> DataFrame:
    """Requests counted by the API metrics: one per request_id, scraper calls left out."""
    return log.where(F.col("path") != F.lit(METRICS_PATH)).dropDuplicates(["request_id"])


def request_counts(requests: DataFrame) -> DataFrame:
    return requests.groupBy("path", "method", "status_code").agg(F.count(F.lit(1)).alias("requests"))


def _histogram_row(requests: DataFrame) -> DataFrame:
    """One aggregated row per (path, method): cumulative counts at every bound."""
    aggs = [F.count_if(F.col("duration_s") <= F.lit(float(b))).cast("bigint").alias(f"__le{i}")
            for i, b in enumerate(LATENCY_BOUNDS)]
    return requests.groupBy("path", "method").agg(
        *aggs, F.sum("duration_s").alias("duration_sum"), F.count(F.lit(1)).alias("request_count"))


def latency_histogram(requests: DataFrame) -> DataFrame:
    """Cumulative bucket counts per (path, method) and bound, with sum and count."""
    hist = _histogram_row(requests)
    buckets = [F.struct(F.lit(b).alias("le"), F.col(f"__le{i}").alias("bucket_count"))
               for i, b in enumerate(LATENCY_BOUNDS)]
    buckets.append(F.struct(F.lit(INF).alias("le"), F.col("request_count").alias("bucket_count")))
    return (hist.select("path", "method", "duration_sum", "request_count", F.explode(F.array(*buckets)).alias("b"))
            .select("path", "method", "b.le", "b.bucket_count", "duration_sum", "request_count"))


def p95_from_buckets(requests: DataFrame, quantile: str = "0.95") -> DataFrame:
    """p95 per (path, method) by linear interpolation inside the histogram bucket
    that holds rank 0.95 n, as a dashboard's histogram_quantile does.  Computed
    on the aggregated row, so the histogram costs one shuffle in total."""
    hist = _histogram_row(requests)
    counts = F.array(*[F.col(f"__le{i}") for i in range(len(LATENCY_BOUNDS))], F.col("request_count"))
    bounds = F.array(*[F.lit(float(b)) for b in LATENCY_BOUNDS])
    rank = F.lit(Decimal(quantile)) * F.col("request_count")
    first = F.array_min(F.filter(F.transform(counts, lambda c, i: F.when(c >= rank, i)), lambda x: x.isNotNull()))
    last_finite = len(LATENCY_BOUNDS) - 1
    hist = hist.withColumn("__i", first).withColumn("__c", counts)
    upper = F.element_at(bounds, F.col("__i") + 1)
    lower = F.when(F.col("__i") == 0, F.lit(0.0)).otherwise(F.element_at(bounds, F.col("__i")))
    c = F.element_at(F.col("__c"), F.col("__i") + 1).cast("double")
    c_below = F.when(F.col("__i") == 0, F.lit(0.0)).otherwise(F.element_at(F.col("__c"), F.col("__i")).cast("double"))
    interpolated = lower + (upper - lower) * (rank.cast("double") - c_below) / (c - c_below)
    p95 = F.when(F.col("__i") > last_finite, F.lit(float(LATENCY_BOUNDS[-1]))).otherwise(interpolated)
    return hist.select("path", "method", F.col("request_count").alias("requests"), p95.alias("p95"))


def _buckets(requests: DataFrame, minutes: int) -> DataFrame:
    return requests.withColumn("bucket_start", F.window("ts", f"{minutes} minutes")["start"])


def request_rate_p95(requests: DataFrame, minutes: int = 5) -> DataFrame:
    """Per bucket and path: requests, rate and the exact nearest-rank p95 latency.

    The p95 is the value at 1-based rank ceil(0.95 n) of the sorted durations.
    Durations are counted before they are ranked, so no task sorts a whole hot path."""
    b = _buckets(requests, minutes)
    q = nearest_rank(b, ["bucket_start", "path"], "duration_s", 95, "p95_latency")
    return q.select("bucket_start", "path", F.col("n").alias("requests"),
                    (F.col("n") / F.lit(minutes * 60.0)).alias("rate_per_s"), "p95_latency")


def request_rate_p95_approx(requests: DataFrame, minutes: int = 5, accuracy: int = 10_000) -> DataFrame:
    """The same series with a mergeable quantile sketch: one aggregation, no sort."""
    b = _buckets(requests, minutes)
    return (b.groupBy("bucket_start", "path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("duration_s", 0.95, accuracy).alias("p95_latency"))
        .select("bucket_start", "path", "requests", (F.col("requests") / F.lit(minutes * 60.0)).alias("rate_per_s"),
                "p95_latency"))
