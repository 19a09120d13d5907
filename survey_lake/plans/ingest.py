"""Ingest: fetch each feed's next date window, append it to the landing zone, then advance the cursor.

Delivery is at-least-once. A failure between the append and the cursor update causes the window to be refetched, and
consecutive windows overlap by one day; curation removes the duplicates. Feeds succeed or fail independently.
"""

import uuid
from dataclasses import dataclass
from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from survey_lake.functions import ColumnOrName, as_column
from survey_lake.functions.times import business_date, format_date, shift_timestamp
from survey_lake.lake import Lake
from survey_lake.operators.fetch_windows import (
    SPAN_DAYS,
    parse_cursor_date,
    day_outcome,
    with_next_window,
    explode_date_ranges,
)
from survey_lake.operators.paging import (
    DAY,
    compute_day_outcomes,
    summarize_pages,
    extract_complete_records,
)
from survey_lake.operators.selection import union_batches
from survey_lake.session import materialize
from survey_lake.sources.api import ApiSource
from survey_lake.sources.landing import append_lines, stamped_lines


@dataclass(frozen=True)
class IngestPolicy:
    """Settings for the size of the fetch window and the handling of incomplete days.

    With ``whole_window``, a feed with an incomplete day writes nothing; otherwise it writes the preceding days.
    """

    span_days: int | None = SPAN_DAYS
    lookback_days: int = 0
    whole_window: bool = True


DAILY_POLICY = IngestPolicy()

_RUN_COLUMNS = ("feed_id", "today", "datalog", "cursor", "date_from", "date_to")


def build_runs(feeds: DataFrame, run_timestamp: ColumnOrName) -> DataFrame:
    """Build one run per ``feed_id``, with its latest fetchable date (``today``) and batch timestamp (``datalog``)."""
    return feeds.select(
        "feed_id",
        business_date(run_timestamp).alias("today"),
        as_column(run_timestamp).alias("datalog"),
    )


def ingest(
    lake: Lake, api: ApiSource, runs: DataFrame, policy: IngestPolicy = DAILY_POLICY
) -> DataFrame:
    """Ingest each run's window and save its cursor. Returns the report from ``ingest_to_landing``."""
    report = ingest_to_landing(lake, api, runs, policy)
    landed_feeds = report.where("landed_through IS NOT NULL")
    lake.cursors.save(
        landed_feeds.withColumn(
            "content", format_date(F.greatest("landed_through", "cursor"))
        )
    )
    return report


def ingest_to_landing(
    lake: Lake, api: ApiSource, runs: DataFrame, policy: IngestPolicy = DAILY_POLICY
) -> DataFrame:
    """Fetch each run's window and append it to the landing zone, without updating the cursors.

    Returns one row per feed: its window, ``ok``, the first ``failure`` and its ``failed_day``,
    ``n_requests``, ``n_landed`` and the last day written (``landed_through``). Per-day outcomes
    are recorded in the lake's ``ingest_log``.

    Lines are counted during the write, and ``n_appended`` is the total for the whole run. If the count or checksum
    does not match the API pages, every feed that landed fails as ``miscounted`` and its cursor is not advanced.
    """
    feeds = runs.join(lake.cursors.read(), "feed_id", "left").withColumn(
        "cursor", parse_cursor_date()
    )
    fetch_ranges = explode_date_ranges(
        with_next_window(feeds, policy.span_days, policy.lookback_days),
        api.days_per_request,
    )
    fetch_ranges = materialize(
        fetch_ranges.select(*_RUN_COLUMNS, "day", "through"),
        lake.path("work/wanted"),
        reuse=True,
    )
    responses = api.responses(
        fetch_ranges.select(*DAY, "through").dropna(), lake.responses
    )
    days = _with_day_outcomes(
        fetch_ranges.join(
            compute_day_outcomes(summarize_pages(responses), api.max_pages),
            list(DAY),
            "left",
        ),
        policy,
    )
    expected_metrics = Observation()
    n_expected = F.when(F.col("lands"), F.col("n_records"))
    days = days.observe(
        expected_metrics,
        F.coalesce(F.sum(n_expected), F.lit(0)).alias("n_lines"),
        _weighted_checksum(n_expected),
    )
    days = materialize(days, f"{lake.ingest_log}/run={uuid.uuid4().hex}")

    days_to_write = days.where("lands").select(
        *DAY, "outcome", "last_page", "n_records", "answers", "datalog"
    )
    write_metrics = append_lines(
        stamped_lines(extract_complete_records(responses, days_to_write)),
        lake.landing,
        _weighted_checksum(F.lit(1)),
    )
    return _build_ingest_report(
        days, confirmed=write_metrics == expected_metrics.get
    ).withColumn("n_appended", F.lit(write_metrics["n_lines"]).cast("long"))


def _weighted_checksum(n_lines: Column) -> Column:
    """Sum line counts weighted by a hash of feed and day, so extra lines cannot offset missing lines elsewhere."""
    return F.coalesce(
        F.sum(n_lines.cast("decimal(18)") * F.hash(*DAY)), F.lit(0)
    ).alias("checksum")


def _with_day_outcomes(days: DataFrame, policy: IngestPolicy) -> DataFrame:
    """Add each day's ``outcome`` and a ``lands`` flag that marks the days to write."""
    # Each partition is small: a feed has one row per day of its fetch window.
    feed_window = Window.partitionBy("feed_id")
    all_complete = F.bool_and(F.col("outcome") == "complete").over(
        feed_window if policy.whole_window else feed_window.orderBy("day")
    )
    return days.withColumn("outcome", day_outcome()).withColumn("lands", all_complete)


def _build_ingest_report(days: DataFrame, confirmed: bool) -> DataFrame:
    is_landed = F.col("lands")
    if not confirmed:
        outcome = F.when(is_landed, "miscounted").otherwise(F.col("outcome"))
        days = days.withColumns({"outcome": outcome, "lands": F.lit(False)})
    first_failure = F.min(
        F.when(F.col("outcome") != "complete", F.struct("day", "outcome"))
    )
    return days.groupBy(*_RUN_COLUMNS).agg(
        F.bool_and(is_landed).alias("ok"),
        first_failure["outcome"].alias("failure"),
        first_failure["day"].alias("failed_day"),
        F.zeroifnull(F.sum("n_requests")).alias("n_requests"),
        F.zeroifnull(F.sum(F.when(is_landed, F.col("n_records")))).alias("n_landed"),
        F.max(F.when(is_landed, F.col("through"))).alias("landed_through"),
    )


def catch_up(
    lake: Lake, api: ApiSource, runs: DataFrame, policy: IngestPolicy = DAILY_POLICY
) -> DataFrame:
    """Run ``ingest`` until every feed has reached its ``today`` or failed. Returns the reports of all runs.

    Each run saves its cursor, so an interrupted backfill resumes where it left off.
    """
    reports = []
    for run_no in count(1):
        report = ingest(lake, api, runs, policy)
        reports.append(report.withColumn("run_no", F.lit(run_no)))
        lagging_feeds = report.where("ok AND date_to < today AND date_to > cursor")
        if lagging_feeds.isEmpty():
            break
        # Landing timestamps have millisecond precision, so 1 ms is the smallest increment that starts a new batch.
        runs = lagging_feeds.select(
            "feed_id",
            "today",
            shift_timestamp("datalog", timedelta(milliseconds=1)).alias("datalog"),
        )
    return union_batches(*reports)
