"""The producer job: publish each new story of the landed feed polls once, over any number of runs.

A run first writes its messages to an outbox, then the polls that it took, and only then
publishes.  The outbox is also the set of seen ids, so it and the topic cannot disagree:
a run that stopped before its polls were written is computed again, and one that stopped
later is published by the next run from the outbox.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import ingest as I
from postpulse.operators.messages import encode_messages
from postpulse.session import shared_dir
from postpulse.sources.sinks import path_exists
from postpulse.sources.tables import read_output
from postpulse.sources.topic import Topic, publish

OUTBOX_SCHEMA = "poll_id bigint, rank int, id bigint, key binary, value binary, timestamp timestamp"


class Producer:
    """Publishes to ``topic``, a folder unless told otherwise, and keeps its state under ``state``."""

    def __init__(self, spark: SparkSession, state: str, topic: Topic | None = None):
        self.spark, self.state = spark, state
        self.topic = topic or Topic(name="raw-posts", path=f"{state}/topic")

    def _log(self, name: str, schema: str) -> DataFrame:
        return read_output(self.spark, f"{self.state}/{name}", f"{schema}, run int")

    def _messages(self, run: int) -> DataFrame:
        return self._log("outbox", OUTBOX_SCHEMA).where(F.col("run") == run)

    def _publish(self, run: int) -> None:
        """Publish a run's messages, stamped with the time of their poll.

        In a folder a repeated attempt replaces the first; a broker can get messages twice then."""
        publish(self._messages(run).select("key", "value", "timestamp", "run"), self.topic, replace="run")
        self.spark.range(1).write.mode("overwrite").parquet(f"{self.state}/published/run={run}")

    def run(self, polls: DataFrame, fetches: DataFrame) -> DataFrame:
        """Publish what the polls not taken before list as new; returns these messages.

        Rejected fetches go to ``quarantine`` with their reason."""
        shared_dir(self.spark)
        taken = self._log("polls", "poll_id bigint").persist()
        try:
            last = taken.agg(F.max("run")).first()[0]
            if last is not None and not path_exists(self.spark, f"{self.state}/published/run={last}/_SUCCESS"):
                self._publish(last)
            run = 0 if last is None else last + 1
            new = polls.join(taken.select("poll_id"), "poll_id", "left_anti").checkpoint()
        finally:
            taken.unpersist()
        if new.isEmpty():
            return self.spark.createDataFrame([], OUTBOX_SCHEMA)
        checked = I.check_items(fetches).select("fetch_id", "item_id", "fetched_at", "reason", "post").persist()
        try:
            I.rejects_of(checked).write.mode("overwrite").parquet(f"{self.state}/quarantine")
            messages = I.publish_new_stories(
                new, checked, lambda posts: encode_messages(posts, keep=["poll_id", "rank", "__feed_id", "__pub_key"]),
                lambda df: df.checkpoint(eager=True),
                seen=self._log("outbox", OUTBOX_SCHEMA).where(F.col("run") < run).select("id"))
        finally:
            checked.unpersist()
        (messages.withColumn("timestamp", F.col("pub_key.polled_at")).drop("pub_key")
         .write.mode("overwrite").parquet(f"{self.state}/outbox/run={run}"))
        new.select("poll_id").distinct().write.mode("overwrite").parquet(f"{self.state}/polls/run={run}")
        self._publish(run)
        return self._messages(run).drop("run")
