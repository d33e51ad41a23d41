"""Take a landed table into a stream in the order of its events.

Files of a landed table come in any order, and one file can span weeks.  A stream over the
files would either take the whole backlog at once or give up on events that come too late.
Here the stream is over slices of event time instead: each names a time range, and its
micro-batch reads the rows of that range, with the range pushed down to the Parquet
statistics.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.sources.tables import read_output

# Rows from which on a slice is closed; a single hour is never cut.
ROWS_PER_SLICE = 20_000_000
SLICE_SCHEMA = "low timestamp, high timestamp"
HOUR = timedelta(hours=1)


def time_slices(rows: DataFrame, time: str, rows_per_slice: int = ROWS_PER_SLICE) -> list[tuple[datetime, datetime]]:
    """Ranges [low, high) of whole UTC hours, ascending, that together hold every row with a time.

    Only the number of rows per hour comes to the driver: about 9,000 numbers for a year."""
    hours = (rows.where(F.col(time).isNotNull()).groupBy(F.date_trunc("hour", time).alias("hour"))
             .agg(F.count(F.lit(1)).alias("rows")).orderBy("hour").collect())
    slices, low, held = [], None, 0
    for hour in hours:
        low, held = low or hour["hour"], held + hour["rows"]
        if held >= rows_per_slice or hour is hours[-1]:
            slices.append((low, hour["hour"] + HOUR))
            low, held = None, 0
    return slices


def run_in_time_order(rows: DataFrame, time: str, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      rows_per_slice: int = ROWS_PER_SLICE):
    """Call ``handler(rows of a slice, epoch)`` for one slice after the other, as a checkpointed stream.

    The slices are stored beside the checkpoint, one file each, and a stopped run goes on
    after the last finished slice.  ``rows`` is a table that has landed completely; rows without
    a time are left out.  Returns the finished query.
    """
    spark, folder = rows.sparkSession, f"{checkpoint}-slices"
    stored = read_output(spark, folder, SLICE_SCHEMA).agg(F.max("high")).first()[0]
    new = [s for s in time_slices(rows, time, rows_per_slice) if stored is None or s[0] >= stored]
    # One write after the other: the stream takes files in the order of their modification times.
    for cut in new:
        spark.createDataFrame([cut], SLICE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    if stored is None and not new:
        return None

    def take(cuts: DataFrame, epoch: int) -> None:
        low, high = cuts.agg(F.min("low"), F.max("high")).first()
        handler(rows.where((F.col(time) >= F.lit(low)) & (F.col(time) < F.lit(high))), epoch)

    stream = spark.readStream.schema(SLICE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)
    query = (stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
