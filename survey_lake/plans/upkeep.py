"""Vacuum and compaction jobs that keep the growing raw tables small and fast to scan."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_lake.functions.times import format_date, micros, utc_date
from survey_lake.lake import Lake
from survey_lake.model import (
    DATALOG_COLUMNS,
    DATE,
    PARENT_KEY_MAPPING,
    SURVEYS_SCHEMA,
    VERSION_KEY,
    struct,
)
from survey_lake.operators.joins import join_on
from survey_lake.operators.selection import union_batches
from survey_lake.operators.versions import get_latest_version_keys

RETENTION = timedelta(days=30)

_VERSION_KEYS = {"surveys": VERSION_KEY, "revisions": PARENT_KEY_MAPPING}


def vacuum(lake: Lake, retention: timedelta = RETENTION) -> DataFrame:
    """Drop superseded deliveries fetched more than ``retention`` before the latest batch.

    Curation produces the same current tables afterwards. Only date partitions with deleted rows are rewritten, and
    both raw tables are committed atomically, so an interrupted run loses no data.

    Returns the row counts before and after, per table and batch date.
    """
    tables_before = lake.raw.read_all()
    latest_batch_micros = (
        tables_before["surveys"].agg(F.unix_micros(F.max("datalog"))).first()[0]
    )
    cutoff = F.timestamp_micros(
        F.lit(latest_batch_micros).cast("bigint") - micros(retention)
    )
    latest_keys = lake.raw.stage(
        "winners", get_latest_version_keys(tables_before["surveys"])
    )

    def is_within_retention(name: str) -> Column:
        return F.coalesce(F.col(DATALOG_COLUMNS[name]) >= cutoff, F.lit(False))

    def join_expired_to_latest(name: str, df: DataFrame, how: str) -> DataFrame:
        return join_on(
            df.where(~is_within_retention(name)), latest_keys, _VERSION_KEYS[name], how
        )

    def get_retained_rows(name: str, df: DataFrame) -> DataFrame:
        return df.where(is_within_retention(name)).unionByName(
            join_expired_to_latest(name, df, "left_semi")
        )

    deleted_row_dates = [
        join_expired_to_latest(name, df, "left_anti").select(
            utc_date(DATALOG_COLUMNS[name])
        )
        for name, df in tables_before.items()
    ]
    dates = [
        day
        for (day,) in DataFrame.union(*deleted_row_dates)
        .toDF("day")
        .select(format_date("day"))
        .distinct()
        .collect()
    ]
    if dates:
        lake.raw.replace_dates(
            {
                name: get_retained_rows(name, df)
                for name, df in lake.raw.read_all(dates).items()
            },
            dates,
        )

    labeled_dfs = [
        df.select(
            F.lit(f"raw_{name}").alias("table_name"),
            utc_date(DATALOG_COLUMNS[name]).alias("batch_date"),
            F.lit(is_after).alias("after"),
        )
        for is_after, tables in ((False, tables_before), (True, lake.raw.read_all()))
        for name, df in tables.items()
    ]
    return (
        union_batches(*labeled_dfs)
        .groupBy("table_name", "batch_date")
        .agg(
            F.count_if(~F.col("after")).alias("n_before"),
            F.count_if("after").alias("n_after"),
        )
    )


def compact(deliveries: DataFrame, folder: str, one_file_per_day: bool = False) -> None:
    """Write a compacted copy of the deliveries to a new ``folder``, partitioned by the UTC date of ``datalog``.

    Each date is split into files based on Spark's advisory partition size. Use ``one_file_per_day`` only for
    consumers that require it, since a single task then writes a whole day regardless of its size.
    """
    dated_df = deliveries.withColumn("batch_date", utc_date("datalog"))
    repartitioned_df = (
        dated_df.repartition("batch_date")
        if one_file_per_day
        else dated_df.hint("rebalance", "batch_date")
    )
    repartitioned_df.write.option("maxRecordsPerFile", 0).parquet(
        folder, partitionBy="batch_date"
    )


def describe_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files, rows, surveys and distinct rows in each date partition of a compacted table."""
    schema = struct(
        **{field.name: field.dataType for field in SURVEYS_SCHEMA}, batch_date=DATE
    )
    df = (
        spark.read.schema(schema)
        .parquet(folder)
        .withColumn("file", F.col("_metadata.file_name"))
    )
    return df.groupBy("batch_date").agg(
        F.count_distinct("file").alias("n_files"),
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct(F.struct(*SURVEYS_SCHEMA.names)).alias("n_distinct_rows"),
    )
