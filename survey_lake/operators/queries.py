"""Queries that apply each table operator and column function to the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_lake.functions import text, times
from survey_lake.model import PARENT_KEY_MAPPING, VERSION_COLUMNS
from survey_lake.operators import fetch_windows, flatten, selection, versions
from survey_lake.sources.tables import open_tables


def flatten_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each nested document into a row of the survey table."""
    return flatten.flatten_surveys(open_tables(spark, data_dir).survey_docs())


def explode_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each revision log into one row per nested entry, with its delivery's version key."""
    return flatten.explode_revisions(open_tables(spark, data_dir).survey_docs())


def flatten_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each revision log entry into a row of the revision table."""
    return flatten.flatten_revisions(open_tables(spark, data_dir).survey_docs())


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each revision's call operator, time and version key, renamed to match the survey table."""
    revisions = versions.rename_version_key(
        open_tables(spark, data_dir).raw_revisions()
    )
    return revisions.select(
        "id", *VERSION_COLUMNS, "revisions_callOperator", "revisions_dateTime"
    )


def filter_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-anonymous detractor deliveries with comments, as defined by the API's filters."""
    deliveries = open_tables(spark, data_dir).raw_surveys()
    return selection.filter_surveys(
        deliveries, ["detractor"], with_comments=True, anonymous=False
    )


def date_range_filter(
    spark: SparkSession,
    data_dir: str,
    date_from: date = date(2024, 2, 26),
    date_to: date = date(2024, 3, 2),
) -> DataFrame:
    """Return deliveries whose purchase date falls in an inclusive range."""
    return selection.filter_date_range(
        open_tables(spark, data_dir).raw_surveys(), "timestamp", date_from, date_to
    )


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate deliveries. A survey refetched in a later batch is not a duplicate."""
    return open_tables(spark, data_dir).raw_surveys().distinct()


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delivery of each survey."""
    return versions.get_current_surveys(open_tables(spark, data_dir).raw_surveys())


def version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each survey's deliveries from newest to oldest."""
    return versions.rank_versions(
        open_tables(spark, data_dir).raw_surveys(), [*VERSION_COLUMNS, "rating_value"]
    )


def version_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions delivered with each survey's latest version, including duplicates."""
    tables = open_tables(spark, data_dir)
    return versions.filter_revisions_by_surveys(
        tables.raw_revisions(), versions.get_latest_version_keys(tables.raw_surveys())
    )


def distinct_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated revisions of each survey's latest version."""
    return open_tables(spark, data_dir).revisions()


def version_join_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current revisions using a null-safe join; ``null_key`` flags version keys that contain a null."""
    tables = open_tables(spark, data_dir)
    revisions = versions.get_current_revisions(
        tables.raw_revisions(), tables.raw_surveys(), null_safe=True
    )
    return revisions.withColumn(
        "null_key",
        F.expr(" OR ".join(f"{name} IS NULL" for name in PARENT_KEY_MAPPING)),
    )


def oldest_first_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Assign each current survey a page and position, oldest purchase first."""
    deliveries = open_tables(spark, data_dir).raw_surveys().where("id IS NOT NULL")
    # Prune the tie-breaker columns after the purchase time; they cannot affect which purchase time is selected.
    leading_columns = deliveries.columns[: deliveries.columns.index("timestamp") + 1]
    surveys = versions.get_current_surveys(
        deliveries.select(*leading_columns, "rating_lastUpdate")
    )
    return selection.paginate_oldest_first(surveys.select("id", "timestamp"), page_size)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four timestamp strings in each document."""
    field_paths = {
        "fetched_at": "datalog",
        "purchased_at": "timestamp",
        "answered_at": "rating.dateTime",
        "updated_at": "rating.lastUpdate",
    }
    timestamp_columns = [
        times.parse_time(path).alias(name) for name, path in field_paths.items()
    ]
    return (
        open_tables(spark, data_dir)
        .survey_docs()
        .select("delivery_id", *timestamp_columns)
    )


def array_pluck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's motive descriptions, preserving order and nulls."""
    return (
        open_tables(spark, data_dir)
        .survey_docs()
        .select(
            "delivery_id",
            F.col("rating.motives.negative.description").alias("negative"),
            F.col("rating.motives.positive.description").alias("positive"),
        )
    )


def array_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each document's motives to the list string format used in the flat tables."""
    return array_pluck(spark, data_dir).withColumns(
        {name: text.format_list(name) for name in ("negative", "positive")}
    )


def struct_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's customer, employee and store IDs; null where the parent struct is missing."""
    id_columns = [
        F.col(f"{entity}.id").alias(f"{entity}_id")
        for entity in ("customer", "employee", "store")
    ]
    return open_tables(spark, data_dir).survey_docs().select("delivery_id", *id_columns)


def date_parse_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed's cursor as a date and format it back to the string that would be stored."""
    feeds = (
        open_tables(spark, data_dir)
        .feed_cursors()
        .select("feed_id", fetch_windows.parse_cursor_date().alias("cursor"))
    )
    return feeds.withColumn("cursor_text", times.format_date("cursor"))


def business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's run timestamp and the corresponding business date."""
    feeds = open_tables(spark, data_dir).feed_cursors()
    return feeds.select(
        "feed_id", "run_at", times.business_date("run_at").alias("today")
    )


def next_window(
    spark: SparkSession, data_dir: str, lookback_days: int = 0
) -> DataFrame:
    """Return the date window for each feed's next run."""
    feeds = (
        open_tables(spark, data_dir)
        .feed_cursors()
        .withColumn("today", times.business_date("run_at"))
    )
    return fetch_windows.with_next_window(feeds, lookback_days=lookback_days).select(
        "feed_id", "date_from", "date_to"
    )


def date_shift_clamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's next window with a one-day lookback, clamped to today."""
    return next_window(spark, data_dir, lookback_days=1)
