"""Column profiling for flat tables."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from survey_lake.functions.times import truncate_to_utc_date
from survey_lake.model import TEXT, TIME
from survey_lake.operators.selection import union_batches


def _cell(field: StructField) -> str:
    """Build the SQL ``stack`` arguments for a column: its name, whether it is text, and its numeric or string value."""
    column = f"`{field.name}`"
    if field.dataType == TEXT:
        return f"'{field.name}', true, CAST(NULL AS BIGINT), {column}"
    numeric_expr = (
        f"unix_micros({column})"
        if field.dataType == TIME
        else f"CAST({column} AS BIGINT)"
    )
    return f"'{field.name}', false, {numeric_expr}, CAST(NULL AS STRING)"


def profile_columns(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row, null and exact distinct counts per group and column, plus blank count and maximum length for text.

    All columns are unpivoted and counted by value in one pass, so frequent values are pre-aggregated before the shuffle.
    """
    fields = [field for field in df.schema if field.name not in by]
    stack_expr = f"stack({len(fields)}, {', '.join(map(_cell, fields))}) AS (column_name, is_text, number, text)"
    unpivoted_df = df.selectExpr(*by, stack_expr)
    value_counts = unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        F.count("*").alias("n")
    )
    is_null = F.col("number").isNull() & F.col("text").isNull()
    n_blank = F.sum(F.when(F.trim("text") == "", F.col("n")).otherwise(0))
    return (
        value_counts.groupBy(*by, "column_name", "is_text")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("n_null"),
            F.count_if(~is_null).alias("n_distinct"),
            F.when(F.col("is_text"), n_blank).alias("n_blank"),
            F.max(F.length("text")).alias("max_length"),
        )
        .drop("is_text")
    )


def profile_by_month(deliveries: DataFrame) -> DataFrame:
    """Profile each column per ingestion month, to detect fields that become empty or change format."""
    return profile_columns(
        deliveries.withColumn("batch_month", truncate_to_utc_date("month", "datalog")),
        ["batch_month"],
    )


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each table's columns with their position and row, null and distinct counts, including for empty tables."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        positions = pa.array(range(1, len(df.columns) + 1), pa.int32())
        columns_df = df.sparkSession.createDataFrame(
            pa.table({"column_name": df.columns, "position": positions})
        )
        counts = [
            F.zeroifnull(metric).alias(metric)
            for metric in ("n_rows", "n_null", "n_distinct")
        ]
        return columns_df.join(profile_columns(df), "column_name", "left").select(
            F.lit(name).alias("table_name"), "column_name", "position", *counts
        )

    return union_batches(*[describe_table(name, df) for name, df in tables.items()])
