"""Reload: rebuild selected date partitions of the raw tables from the landed documents."""

from datetime import date

from pyspark.sql import DataFrame

from survey_lake.functions.times import parse_time, utc_date
from survey_lake.lake import Lake
from survey_lake.operators.flatten import flatten_revisions, flatten_surveys


def reload(lake: Lake, documents: DataFrame, first: date, last: date) -> list[date]:
    """Overwrite both raw tables for each UTC date from ``first`` to ``last`` that has documents, and return those dates.

    A date's stored revisions are removed even if its documents contain none. Partitions without documents are
    neither read nor written. Documents without a parseable datalog are ignored. All partitions are replaced
    atomically, so an interrupted run is safe to retry, and overlapping ranges can be reloaded in any order.

    Reloading a date clears its retraction. The current tables are updated by the next ``curate``.
    """
    if first > last:
        raise ValueError(f"the first date {first} is after the last date {last}")
    batch_date = utc_date(parse_time("datalog"))
    documents_in_range = lake.raw.stage(
        "reloaded", documents.where(batch_date.between(first, last))
    )
    dates = sorted(
        day for (day,) in documents_in_range.select(batch_date).distinct().collect()
    )
    if dates:
        lake.raw.replace_dates(
            {
                "surveys": flatten_surveys(documents_in_range),
                "revisions": flatten_revisions(documents_in_range),
            },
            dates,
        )
        lake.retractions.lift(dates)
    return dates
