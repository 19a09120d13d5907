"""Health checks that identify blocked feeds and the cause."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.times import business_date
from survey_lake.operators.fetch_windows import (
    day_outcome,
    with_next_window,
    explode_date_ranges,
)
from survey_lake.operators.paging import DAY, compute_day_outcomes, summarize_pages


def check_feed_health(feeds: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize each feed's backlog from its cursor to the business date of its run, based on the given responses.

    ``blocked_by`` is ``bad_cursor``, ``reversed_window``, or the outcome of ``blocked_on``, the first
    day that cannot be read completely; it is null if the feed is not blocked. ``n_waiting`` counts the
    records in complete days, which shows the size of a blocked feed's backlog. Nothing is written to landing.
    """
    windows = with_next_window(
        feeds.withColumn("today", business_date("run_at")), span_days=None
    )
    days = explode_date_ranges(windows).join(
        compute_day_outcomes(summarize_pages(responses)), list(DAY), "left"
    )
    days = days.withColumn("outcome", day_outcome())
    is_incomplete = F.col("outcome") != "complete"
    first_incomplete = F.min(F.when(is_incomplete, F.struct("day", "outcome")))
    return days.groupBy(
        "feed_id", F.datediff("date_to", "date_from").alias("days_behind")
    ).agg(
        first_incomplete["outcome"].alias("blocked_by"),
        first_incomplete["day"].alias("blocked_on"),
        F.count(F.when(is_incomplete, F.col("day"))).alias("n_incomplete_days"),
        F.zeroifnull(F.sum("n_records")).alias("n_waiting"),
    )
