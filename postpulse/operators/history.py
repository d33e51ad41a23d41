"""Post history: replay removal, latest state, the serving cache and batch stats.

The consumer writes at least once, so a batch can appear again with a later
``written_at``.  A batch's true rows are those at its earliest write.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.text import post_type
from postpulse.functions.timefmt import iso_utc_micros, space_iso_utc
from postpulse.operators.common import running_total_at
from postpulse.schemas import POST_HISTORY

CACHE_TTL_SECONDS = 86_400
HISTORY_COLUMNS = [f.name for f in POST_HISTORY.fields]
# The greatest of these is a post's last written version.
LAST_WRITE = ["written_at", "fetched_at", "batch_id"]


def _ttl(seconds: int = CACHE_TTL_SECONDS):
    return F.make_dt_interval(secs=F.lit(seconds))


def dedup_history(history: DataFrame) -> DataFrame:
    """Each batch once, as first written; exact duplicate rows once.

    One shuffle on batch_id: the window and the row dedup both cluster on it.
    """
    first = F.min("written_at").over(Window.partitionBy("batch_id"))
    true_rows = history.withColumn("__first", first).where(F.col("written_at") == F.col("__first"))
    return true_rows.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("__n")).select(*HISTORY_COLUMNS)


def latest_posts(history: DataFrame) -> DataFrame:
    """The last written version of each post: greatest (written_at, fetched_at, batch_id).

    A grouped max_by, so map-side partial aggregation absorbs hot posts.
    """
    order = F.struct(*LAST_WRITE)
    row = F.struct(*HISTORY_COLUMNS)
    return (history.groupBy("id").agg(F.max_by(row, order).alias("__r"))
            .select("__r.*"))


def expire_posts(history: DataFrame, now: datetime) -> DataFrame:
    """Cache records alive at ``now``: a record lives 24 hours from its last write."""
    written = history.where(F.col("written_at") <= F.lit(now))
    last = written.groupBy("id").agg(F.max("written_at").alias("written_at"))
    return (last.withColumn("expires_at", F.col("written_at") + _ttl())
            .where(F.lit(now) < F.col("expires_at")))


def cache_records(posts: DataFrame) -> DataFrame:
    """Serving records: six fields as text, '' for a null title, no sentiment."""
    return posts.select(
        "id",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        "author",
        F.col("score").cast("string").alias("score"),
        F.col("num_comments").cast("string").alias("num_comments"),
        post_type("text").alias("post_type"),
        space_iso_utc("created_at").alias("created_at"),
        "written_at",
    )


def batch_totals(true_rows: DataFrame) -> DataFrame:
    """Per batch: batch_time, size and the exact integer score sum."""
    return true_rows.groupBy("batch_id").agg(
        F.min("written_at").alias("batch_time"),
        F.count(F.lit(1)).alias("last_batch_size"),
        F.sum(F.col("score").cast("decimal(38,0)")).alias("__score_sum"),
    )


def half_even_mean(total: str, count: str, digits: int = 2):
    """Mean of an exact integer sum, rounded half to even."""
    return F.bround(F.col(total).cast("decimal(38,0)") / F.col(count).cast("decimal(38,0)"), digits).cast("double")


def live_posts_at(history: DataFrame, points: DataFrame, time: str, total: str) -> DataFrame:
    """For each point time T: distinct posts whose latest write w <= T has T < w + 24 h.

    That is the number of posts with any write in (T - 24 h, T].  Writes of one
    post in the same hour overlap, so they collapse to [first, last + 24 h) per
    (post, hour) before any per-post work; the per-post islands then become +1/-1
    events and a distributed running total answers every point.
    """
    hourly = (history.groupBy("id", F.date_trunc("hour", "written_at").alias("__h"))
              .agg(F.min("written_at").alias("__s"), F.max("written_at").alias("__last")))
    hourly = hourly.withColumn("__e", F.col("__last") + _ttl())
    w = Window.partitionBy("id").orderBy("__s", "__e").rowsBetween(Window.unboundedPreceding, -1)
    hourly = hourly.withColumn("__prev_end", F.max("__e").over(w))
    hourly = hourly.withColumn("__new", (F.col("__prev_end").isNull() | (F.col("__s") > F.col("__prev_end"))).cast("int"))
    w2 = Window.partitionBy("id").orderBy("__s", "__e").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hourly = hourly.withColumn("__island", F.sum("__new").over(w2))
    islands = hourly.groupBy("id", "__island").agg(F.min("__s").alias("__start"), F.max("__e").alias("__end"))
    events = (islands.select(F.col("__start").alias("__et"), F.lit(1).alias("__delta"))
              .unionByName(islands.select(F.col("__end").alias("__et"), F.lit(-1).alias("__delta"))))
    # An island ending exactly at T no longer counts (T < w + 24 h), so ends at T are subtracted.
    events = events.withColumnRenamed("__et", time)
    return running_total_at(events, points, time, "__delta", total=total)


def batch_stats(history: DataFrame) -> DataFrame:
    """Per batch: time, size, mean score (half-even, 2 decimals) and live cached posts."""
    totals = batch_totals(dedup_history(history))
    stats = totals.select("batch_id", "batch_time", "last_batch_size",
                          half_even_mean("__score_sum", "last_batch_size").alias("avg_score"))
    return live_posts_at(history, stats, "batch_time", "total_posts_cached")


def latest_stats(stats: DataFrame, now: datetime) -> DataFrame:
    """The stats of the newest batch at or before ``now``; no row when none."""
    latest = (stats.where(F.col("batch_time") <= F.lit(now))
              .agg(F.max_by(F.struct(*stats.columns), F.struct("batch_time", "batch_id")).alias("__r"))
              .where(F.col("__r").isNotNull()).select("__r.*"))
    return latest.select("batch_id", iso_utc_micros("batch_time").alias("last_batch_time"),
                         "last_batch_size", "avg_score", "total_posts_cached")


def daily_gains(versions: DataFrame, most: int = 10) -> DataFrame:
    """Per UTC day of fetching, the ``most`` posts whose score grew most, as their last version of the day.

    A post's last version of a day is the one fetched last, then by score, title and text.  ``gain`` is its
    score minus that of the post's last version on the nearest earlier day it was fetched, or
    its whole score.  Ties go to the smaller id; ``place`` counts from 1.  Versions combine before the
    first shuffle, and each task cuts its days to ``most`` posts before the second.
    """
    row = F.struct("fetched_at", "score", "title", "text")
    closing = (versions.groupBy("id", F.to_date("fetched_at").alias("day")).agg(F.max(row).alias("r"))
               .select("id", "day", "r.score", "r.title", "r.text"))
    earlier = F.lag("score").over(Window.partitionBy("id").orderBy("day"))
    place = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("gain"), "id"))
    return (closing.withColumn("gain", F.col("score") - F.coalesce(earlier, F.lit(0)))
            .withColumn("place", place).where(F.col("place") <= most))
