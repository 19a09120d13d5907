"""Entry points that run each data quality check on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from survey_lake.quality import deliveries, feeds, landing, profile, revisions
from survey_lake.sources.landing import DAY_FIELD, FEED_FIELD
from survey_lake.sources.tables import open_tables


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's lag, first blocking day and number of pending records."""
    tables = open_tables(spark, data_dir)
    return feeds.check_feed_health(tables.feed_cursors(), tables.api_pages())


def batch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, surveys and files that each ingest run appended to landing."""
    return landing.count_by_batch(open_tables(spark, data_dir).landing_lines())


def json_infer_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the landed JSON lines."""
    return landing.infer_paths(open_tables(spark, data_dir).landing_lines())


def type_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that the fixed schema silently converts to null, per file and field."""
    return landing.audit_type_losses(open_tables(spark, data_dir).landing_lines())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new source fields that are missing from the fixed schema."""
    return landing.detect_schema_drift(
        open_tables(spark, data_dir).landing_lines(), expected=[FEED_FIELD, DAY_FIELD]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw survey column per ingestion month."""
    return profile.profile_by_month(open_tables(spark, data_dir).raw_surveys())


def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find version keys that were delivered with conflicting content."""
    return deliveries.find_version_conflicts(open_tables(spark, data_dir).raw_surveys())


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, edited, refetched and stale surveys in each batch."""
    return deliveries.count_delivery_outcomes(
        open_tables(spark, data_dir).raw_surveys()
    )


def batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which no batch landed."""
    return deliveries.batch_gaps(open_tables(spark, data_dir).raw_surveys())


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of updates that each lookback window length would capture."""
    return deliveries.compute_lookback_coverage(
        open_tables(spark, data_dir).raw_surveys()
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that were surveyed more than once."""
    return deliveries.find_duplicate_transactions(
        open_tables(spark, data_dir).surveys()
    )


def revision_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw revisions by counting those kept and those dropped for each reason."""
    tables = open_tables(spark, data_dir)
    return revisions.reconcile(tables.raw_surveys(), tables.raw_revisions())


def revision_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revision logs that are internally inconsistent or do not match their survey's rating."""
    return revisions.find_chain_breaks(open_tables(spark, data_dir).survey_docs())
