"""Date windows for each feed's next incremental fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_lake.functions import ColumnOrName
from survey_lake.functions.times import parse_date

# Maximum number of days a cursor can advance in one run.
SPAN_DAYS = 5


def parse_cursor_date(content: ColumnOrName = "content") -> Column:
    """Parse the last fetched date from the first pipe-delimited field of a cursor's first line, or return null."""
    return parse_date(F.regexp_extract(content, r"^[^|\r\n]*", 0))


def with_next_window(
    feeds: DataFrame, span_days: int | None = SPAN_DAYS, lookback_days: int = 0
) -> DataFrame:
    """Add ``date_from`` and ``date_to`` to feeds, based on their cursor ``content`` and ``today`` columns.

    The window starts on the cursor date, which was only partially fetched, or ``lookback_days``
    earlier to capture late updates. It ends ``span_days`` after its start, capped at today.
    Both bounds are null if the cursor cannot be parsed. A future-dated cursor produces a
    reversed window.
    """
    if span_days is not None and lookback_days >= span_days:
        raise ValueError(
            "the span must be longer than the lookback, or no cursor would ever move"
        )
    start = F.date_sub(parse_cursor_date(), lookback_days)
    end = (
        F.col("today")
        if span_days is None
        else F.least(F.date_add(start, span_days), "today")
    )
    return feeds.withColumns(
        {"date_from": start, "date_to": F.when(start.isNotNull(), end)}
    )


def explode_date_ranges(windows: DataFrame, step: int = 1) -> DataFrame:
    """Explode each window into ranges of up to ``step`` days, from ``day`` to ``through`` inclusive.

    A null or reversed window produces one row with a null ``day``.
    """
    # Use epoch days, because date sequences depend on the session time zone.
    epoch_days = F.sequence(
        F.unix_date("date_from"), F.unix_date("date_to"), F.lit(step)
    )
    ranges = windows.withColumn(
        "day",
        F.explode_outer(F.when(F.col("date_from") <= F.col("date_to"), epoch_days)),
    )
    range_start = F.date_from_unix_date("day")
    range_end = F.when(
        range_start.isNotNull(), F.least(F.date_add(range_start, step - 1), "date_to")
    )
    return ranges.withColumns({"day": range_start, "through": range_end})


def day_outcome() -> Column:
    """Return the day's fetch ``outcome``, or the reason it is missing.

    Expects the output of ``explode_date_ranges`` joined to the per-day outcomes.
    """
    return (
        F.when(F.col("date_from").isNull(), "bad_cursor")
        .when(F.col("day").isNull(), "reversed_window")
        .otherwise(F.coalesce("outcome", F.lit("unanswered")))
    )
