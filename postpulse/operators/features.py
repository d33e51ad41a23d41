"""Post features: the feature view, point-in-time training features and the
online store's materialization.

Feature rows are post versions keyed by ``post_id`` with an event time
(``created_at`` by default).  All features of a result come from one version,
carried as one struct, so a null field is never filled from another version.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import post_type
from postpulse.operators.common import asof_latest

FEATURE_TTL = timedelta(days=7)
FEATURES = ["score", "num_comments", "author", "post_type"]
# Newest version first by event time, then fetch time, then write time.
VERSION_ORDER = ["created_at", "fetched_at", "written_at"]


def feature_view(history: DataFrame) -> DataFrame:
    """History rows as feature rows: key, event time, tie-break times and five features."""
    return history.select(
        F.col("id").alias("post_id"), "created_at", "fetched_at", "written_at", "title", "score",
        "num_comments", post_type("text").alias("post_type"), "author")


def training_features(entities: DataFrame, features: DataFrame, event_time: str = "created_at",
                      ttl: timedelta = FEATURE_TTL, columns: list[str] = FEATURES) -> DataFrame:
    """For each entity row, the feature ``columns`` of the newest version with
    ``event_timestamp - ttl <= event_time <= event_timestamp``, else nulls.

    A point-in-time (as-of) join on (post_id, hourly time bucket); the TTL is a
    filter on the newest version at or before the entity time."""
    tiebreak = [c for c in VERSION_ORDER if c != event_time]
    if event_time == "fetched_at":
        tiebreak = ["written_at"]
    joined = asof_latest(entities, features, ["post_id"], "event_timestamp", event_time, tiebreak, columns,
                         lookback_seconds=int(ttl.total_seconds()))
    return joined.select(*entities.columns, *[F.col("match")[c].alias(c) for c in columns])


def newest_in_interval(features: DataFrame, start: datetime | None, end: datetime,
                       include_start: bool = True) -> DataFrame:
    """Per post, the newest feature row with event time in the run's interval."""
    cond = F.col("created_at") <= F.lit(end)
    if start is not None:
        cond &= (F.col("created_at") >= F.lit(start)) if include_start else (F.col("created_at") > F.lit(start))
    return newest_per_post(features.where(cond))


def newest_per_post(features: DataFrame) -> DataFrame:
    cols = ["post_id", *FEATURES, *VERSION_ORDER]
    return (features.groupBy("post_id")
            .agg(F.max_by(F.struct(*cols), F.struct(*VERSION_ORDER)).alias("__r")).select("__r.*"))


def online_features(post_ids: DataFrame, store: DataFrame) -> DataFrame:
    """The stored features of each requested post; nulls when the store lacks it."""
    ids = post_ids.select("post_id").distinct()
    return ids.join(store.select("post_id", *FEATURES), "post_id", "left")
