"""Approximate queries over the tables in a data directory. Sketches are materialized, then queried."""

from pyspark.sql import DataFrame, SparkSession

from survey_lake.functions.times import parse_time
from survey_lake.session import materialize, new_scratch_path
from survey_lake.sketches import bloom, summaries
from survey_lake.sources.tables import open_tables


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store and month, with subtotals and a grand total."""
    sketches_df = summaries.customer_sketches(
        open_tables(spark, data_dir).raw_surveys()
    )
    return summaries.estimate_distinct_customers(
        materialize(sketches_df, new_scratch_path(spark, "customer-sketches"))
    )


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail ingestion lag of updates."""
    return summaries.estimate_lag_quantiles(open_tables(spark, data_dir).raw_surveys())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent survey, customer, employee and store IDs in the deliveries."""
    return summaries.find_heavy_hitters(
        open_tables(spark, data_dir).raw_surveys(),
        ["id", "customer_id", "employee_id", "store_id"],
    )


def approx_seen_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each landed document whose version may already exist in the raw table."""
    tables = open_tables(spark, data_dir)
    filter_df = bloom.build_filter(tables.raw_surveys(), ["id", "rating_lastUpdate"])
    filter_df = materialize(filter_df, new_scratch_path(spark, "seen-versions"))
    landed_df = tables.survey_docs().select(
        "delivery_id", "id", parse_time("rating.lastUpdate").alias("last_update")
    )
    return bloom.probe_filter(landed_df, ["id", "last_update"], filter_df, "maybe_seen")
