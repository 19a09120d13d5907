"""Estimate distinct customers, ingestion lag and heavy hitters with Spark's built-in sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.functions.times import micros_between, truncate_to_utc_date


def customer_sketches(deliveries_df: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of customers per store and month. The default standard error is 0.8%."""
    return (
        deliveries_df.dropna(subset=["customer_id", "store_id", "rating_dateTime"])
        .groupBy(
            "store_id", truncate_to_utc_date("month", "rating_dateTime").alias("month")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("customer_id", precision).alias("customers"),
        )
    )


def estimate_distinct_customers(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per store and month, per store, per month and overall."""
    return sketches_df.cube("store_id", "month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("n_customers"),
    )


def estimate_lag_quantiles(
    deliveries_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate ingestion lag quantiles in seconds, per update month and overall.

    Each quantile is an observed lag with a relative rank error of at most ``1 / accuracy``.
    """
    versions_df = (
        deliveries_df.dropna(subset=["id", "rating_lastUpdate", "datalog"])
        .groupBy("id", "rating_lastUpdate")
        .agg(F.min("datalog").alias("first_seen"))
    )
    lags_df = versions_df.select(
        truncate_to_utc_date("month", "rating_lastUpdate").alias("month"),
        (micros_between("rating_lastUpdate", "first_seen") / 1e6).alias("lag"),
    )
    quantiles = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags_df.rollup("month").agg(
        F.count("*").alias("n_versions"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(("p50", "p90", "p99"))
        ],
        F.max("lag").alias("max_lag"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005, lanes: int = 256
) -> DataFrame:
    """Return the values that occur in at least ``min_share`` of all rows, with estimated counts.

    The count error is at most a tenth of that share, and values just below the threshold may be included.
    Only frequent-items sketches are shuffled. They are pre-aggregated into ``lanes`` groups so that no
    single task has to merge a sketch from every input partition.
    """
    max_items_tracked = math.ceil(50 / min_share)
    share_threshold = 0.75 * min_share
    sketch_aggs = [
        F.expr(f"approx_top_k_accumulate(`{name}`, {max_items_tracked})").alias(name)
        for name in columns
    ]
    partial_df = df.groupBy(F.spark_partition_id() % lanes).agg(
        F.count("*").alias("total"), *sketch_aggs
    )
    merged_df = (
        partial_df.unpivot("total", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    top_items = F.expr(
        f"approx_top_k_estimate(sketch, {math.ceil(2 / share_threshold)})"
    )
    return (
        merged_df.select("column_name", "total", F.inline(top_items))
        .where(
            F.col("item").isNotNull()
            & (F.col("count") >= share_threshold * F.col("total"))
        )
        .select(
            "column_name", F.col("item").alias("value"), F.col("count").alias("n_rows")
        )
    )
