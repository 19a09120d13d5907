"""Reconcile: compare each zone with its upstream source and repair only the differences.

Incremental processing never rereads history, so a lost file or a skipped run would go undetected.
The audits do a full scan and compare row counts and checksums, and the repairs rewrite only the mismatched
dates or surveys. All repairs are idempotent.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.times import format_date, parse_date, parse_time, utc_date
from survey_lake.lake import Lake
from survey_lake.model import DATALOG_COLUMNS, DATE, FLAG, LONG, TEXT, TIME, struct
from survey_lake.operators.fetch_windows import parse_cursor_date, explode_date_ranges
from survey_lake.operators.flatten import flatten_lines, parse_lines
from survey_lake.operators.paging import DAY
from survey_lake.operators.versions import get_current_revisions, get_current_surveys
from survey_lake.plans.rebuild import recurate_surveys
from survey_lake.sources.files import make_folder
from survey_lake.sources.landing import DAY_FIELD, FEED_FIELD, read_lines

# Selects the dates to reload from landing. For any other date, the raw tables may hold the only copy of some rows.
RELOADABLE_CONDITION = "status IN ('missing', 'differs') AND batch_date IS NOT NULL"

_INGEST_LOG_SCHEMA = struct(
    feed_id=LONG, day=DATE, through=DATE, datalog=TIME, n_records=LONG, lands=FLAG
)
_BATCH_METADATA_SCHEMA = struct(**{FEED_FIELD: LONG, DAY_FIELD: TEXT}, datalog=TEXT)
_SURVEY_ID_COLUMNS = {"surveys": "id", "revisions": "satisfaction_survey_id"}


def audit_landing(lake: Lake) -> DataFrame:
    """Compare line counts in the ingest log with those in the landing zone, per batch, feed and date range.

    Rows have ``feed_id``, ``day``, ``through``, ``datalog``, ``n_promised``, ``n_found``, and a ``status`` of
    ``intact``, ``short`` or ``surplus``. Malformed lines and lines from other loaders have no feed id and are ignored.
    """
    for path in (lake.ingest_log, lake.landing):
        make_folder(lake.spark, path)
    log_entries = (
        lake.spark.read.schema(_INGEST_LOG_SCHEMA)
        .parquet(lake.ingest_log, recursiveFileLookup=True)
        .where("lands")
    )
    # Truncate to milliseconds to match the precision of landing timestamps.
    expected = log_entries.withColumn(
        "datalog", F.timestamp_millis(F.unix_millis("datalog"))
    )
    batch_metadata = parse_lines(
        read_lines(lake.spark, lake.landing), _BATCH_METADATA_SCHEMA
    ).where(F.isnotnull(FEED_FIELD))
    actual = batch_metadata.select(
        FEED_FIELD, parse_date(DAY_FIELD), parse_time("datalog")
    ).toDF(*DAY, "datalog")
    counts = (
        expected.unionByName(actual, allowMissingColumns=True)
        .groupBy(*DAY, "datalog")
        .agg(
            F.coalesce(F.max("through"), "day").alias("through"),
            F.zeroifnull(F.sum("n_records")).alias("n_promised"),
            F.count_if(F.isnull("n_records")).alias("n_found"),
        )
    )
    count_diff = F.col("n_found") - F.col("n_promised")
    status = (
        F.when(count_diff == 0, "intact")
        .when(count_diff < 0, "short")
        .otherwise("surplus")
    )
    return counts.select(
        *DAY, "through", "datalog", "n_promised", "n_found", status.alias("status")
    )


def find_incomplete_days(audit: DataFrame) -> DataFrame:
    """Return each ``feed_id`` and ``day`` whose latest batch has status ``short`` in ``audit_landing``."""
    date_ranges = audit.withColumnsRenamed({"day": "date_from", "through": "date_to"})
    latest_status = (
        explode_date_ranges(date_ranges)
        .groupBy(*DAY)
        .agg(F.max_by("status", "datalog").alias("status"))
    )
    return latest_status.where("status = 'short'").select(*DAY)


def rewind(lake: Lake, audit: DataFrame) -> DataFrame:
    """Reset each feed's cursor to its earliest day in ``find_incomplete_days``, so the next ingest refetches it.

    Returns the ``feed_id`` and ``day`` of the updated cursors. Cursors are never moved forward.
    """
    first_incomplete_days = (
        find_incomplete_days(audit).groupBy("feed_id").agg(F.min("day").alias("day"))
    )
    feeds_to_rewind = first_incomplete_days.join(lake.cursors.read(), "feed_id").where(
        F.col("day") < parse_cursor_date()
    )
    cursor_updates = lake.raw.stage("rewound", feeds_to_rewind.select(*DAY))
    if not cursor_updates.isEmpty():
        lake.cursors.save(cursor_updates.withColumn("content", format_date("day")))
    return cursor_updates


def build_expected_raw_tables(lake: Lake) -> dict[str, DataFrame]:
    """Build the expected raw tables from the landing zone, excluding retracted batches."""
    return lake.retractions.applied_to(
        *flatten_lines(read_lines(lake.spark, lake.landing))
    )


def audit_raw(lake: Lake, expected: Mapping[str, DataFrame]) -> DataFrame:
    """Compare ``expected`` with the raw zone per ``batch_date``, with survey counts in ``n_expected`` and ``n_stored``.

    The ``status`` is ``intact`` if both tables match exactly, including duplicates. Otherwise it is ``history``
    if no surveys are expected, ``missing`` if none are stored, ``surplus`` if more are stored than expected,
    or else ``differs``, as with a vacuumed date. Null dates form their own group.
    """
    stored = {name: lake.raw.read_or_empty(name) for name in expected}
    status = (
        F.when(F.col("same_surveys") & F.col("same_revisions"), "intact")
        .when(F.col("n_expected") == 0, "history")
        .when(F.col("n_stored") == 0, "missing")
        .when(F.col("n_stored") > F.col("n_expected"), "surplus")
        .otherwise("differs")
    )
    comparison = _compare_checksums(
        expected,
        stored,
        {name: utc_date(column) for name, column in DATALOG_COLUMNS.items()},
    )
    return comparison.select(
        F.col("key").alias("batch_date"),
        status.alias("status"),
        "n_expected",
        "n_stored",
    )


def repair_raw(lake: Lake, expected: Mapping[str, DataFrame]) -> DataFrame:
    """Atomically overwrite the ``audit_raw`` dates that match ``RELOADABLE_CONDITION``.

    Returns the audit, which is valid until the next repair. Any stream that appends to the raw tables
    must catch up first, or it would append the same files again.
    """
    audit = lake.raw.stage("audit", audit_raw(lake, expected))
    if dates := [row.batch_date for row in audit.where(RELOADABLE_CONDITION).collect()]:
        replacements = {
            name: df.where(utc_date(DATALOG_COLUMNS[name]).isin(dates))
            for name, df in expected.items()
        }
        lake.raw.replace_dates(replacements, dates)
    return audit


def audit_current(lake: Lake, null_safe: bool = False) -> DataFrame:
    """Return the ``id`` of each survey that differs from a full curation of the raw zone; null ids form one group.

    The ``status`` is ``missing``, ``surplus`` (no raw records), ``differs``, or ``log_differs`` (revisions only).
    """
    raw_tables = lake.raw.read_all()
    expected = {
        "surveys": get_current_surveys(raw_tables["surveys"]),
        "revisions": get_current_revisions(
            raw_tables["revisions"], raw_tables["surveys"], null_safe
        ),
    }
    stored = {name: lake.current.read_or_empty(name) for name in expected}
    status = (
        F.when(F.col("same_surveys"), "log_differs")
        .when(F.col("n_stored") == 0, "missing")
        .when(F.col("n_expected") == 0, "surplus")
        .otherwise("differs")
    )
    comparison = _compare_checksums(
        expected, stored, {name: F.col(key) for name, key in _SURVEY_ID_COLUMNS.items()}
    )
    mismatches = comparison.where("NOT (same_surveys AND same_revisions)")
    return mismatches.select(F.col("key").alias("id"), status.alias("status"))


def repair_current(lake: Lake, null_safe: bool = False) -> DataFrame:
    """Rebuild only the surveys flagged by ``audit_current``. Returns the audit, which is valid until the next repair."""
    audit = lake.current.stage("audit", audit_current(lake, null_safe))
    if not audit.isEmpty():
        recurate_surveys(lake, lake.raw.read_all(), audit.select("id"), null_safe)
    return audit


def _compare_checksums(
    expected: Mapping[str, DataFrame],
    stored: Mapping[str, DataFrame],
    keys: Mapping[str, Column],
) -> DataFrame:
    """Return expected and stored survey counts per ``key``, with ``same_surveys`` and ``same_revisions`` flags.

    The 64-bit hashes of expected rows are added and those of stored rows subtracted, so matching data sums to 0 in any order.
    """

    def compute_signed_hashes(name: str, df: DataFrame, sign: int) -> DataFrame:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = (
            F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(19)")
            * sign
        )
        return df.select(keys[name], F.lit(name), F.lit(sign), row_hash).toDF(
            "key", "name", "sign", "digest"
        )

    hash_dfs = [
        compute_signed_hashes(name, df, sign)
        for sign, tables in ((1, expected), (-1, stored))
        for name, df in tables.items()
    ]
    counts = [
        F.count_if((F.col("name") == "surveys") & (F.col("sign") == sign)).alias(
            count_column
        )
        for count_column, sign in (("n_expected", 1), ("n_stored", -1))
    ]
    match_flags = [
        F.expr(f"sum(if(name = '{name}', digest, 0)) = 0").alias(f"same_{name}")
        for name in expected
    ]
    return reduce(DataFrame.union, hash_dfs).groupBy("key").agg(*counts, *match_flags)
