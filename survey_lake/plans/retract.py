"""Retract: remove bad ingest batches from the raw tables and roll the current tables back to the remaining data."""

from datetime import date

from pyspark.sql import DataFrame

from survey_lake.functions.times import utc_date
from survey_lake.lake import Lake
from survey_lake.plans.rebuild import recurate_surveys


def retract(lake: Lake, first: date, last: date, null_safe: bool = False) -> DataFrame:
    """Remove rows whose ``datalog`` falls on the UTC dates ``first`` to ``last``. Rows with a null ``datalog`` are kept.

    Only surveys whose current version is removed are re-curated, and each has the revision log of its latest remaining
    version restored. The raw tables simply drop the date partitions. Upgraded tables are handled the same way. Each
    zone is evaluated on its own rows and committed atomically, so an interrupted run is safe to retry and a second
    run writes nothing. The batches stay in landing, but jobs that read it skip them until their dates are reloaded.

    Returns the ``id`` of each survey whose current version was removed. The result is valid until the next retraction.
    """
    if first > last:
        raise ValueError(f"the first date {first} is after the last date {last}")
    lake.retractions.add(first, last)
    if lake.wide.raw.head():
        _roll_back(lake.wide, first, last, null_safe)
    return _roll_back(lake, first, last, null_safe)


def _roll_back(lake: Lake, first: date, last: date, null_safe: bool) -> DataFrame:
    dates = lake.raw.dates()
    retracted_dates = {
        day for day in dates if day and first.isoformat() <= day <= last.isoformat()
    }
    affected_surveys = lake.current.read_or_empty("surveys").where(
        utc_date("datalog").between(first, last)
    )
    affected_surveys = lake.current.stage("retracted", affected_surveys.select("id"))
    if not affected_surveys.isEmpty():
        recurate_surveys(
            lake,
            lake.raw.read_all(dates - retracted_dates),
            affected_surveys,
            null_safe,
        )
    if retracted_dates:
        lake.raw.replace_dates({}, retracted_dates)
    return affected_surveys
