"""Sessionization: group events into sessions separated by a maximum inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from survey_lake.functions.times import micros, micros_between, periods_since_epoch


def with_session_start(
    events: DataFrame, keys: Sequence[str], time_col: str, gap: timedelta
) -> DataFrame:
    """Add ``started_at``, the timestamp of the first event in each event's session.

    Events are grouped into time buckets of width ``gap``, so all events in a bucket share a session. Only
    the buckets are sorted, and their number per key is bounded by the time range, even for hot keys.
    Keys and timestamps must not be null. ``events`` is read twice and should be cheap to read.
    """
    bucketed = events.withColumn("_cell", periods_since_epoch(time_col, gap))
    buckets = bucketed.groupBy(*keys, "_cell").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(*keys).orderBy("_cell")
    is_same_session = micros_between(F.lag("last").over(window), "first") <= micros(gap)
    session_starts = buckets.withColumn(
        "start", F.when(is_same_session, None).otherwise(F.col("first"))
    ).select(*keys, "_cell", F.max("start").over(window).alias("started_at"))
    return bucketed.join(session_starts, [*keys, "_cell"]).drop("_cell")
