"""Test helpers for comparing results as multisets of rows."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from survey_lake.sources.tables import SCHEMAS
from survey_lake.specs import expand_macros


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each exported table registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = f"{data_dir}/{table_name}.parquet"
            file_pattern = f"{path}/*.parquet" if Path(path).is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(expand_macros(sql)).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _sort_key(value: object) -> str:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return "[" + "\0".join(map(_sort_key, value)) + "]"
    if isinstance(value, float):
        return f"{value + 0.0:.5g}"
    return repr(value.astimezone(UTC) if isinstance(value, datetime) else value)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table | list[dict],
    expected: DataFrame | pa.Table | list[dict],
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(result if isinstance(result, list) else records(result), key=_sort_key)
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def frame(spark: SparkSession, rows: list[dict], schema: StructType | str) -> DataFrame:
    """Create a DataFrame from the given rows, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def sorted_column_values(df: DataFrame, column: str) -> list:
    """Return a column's values in ascending order, with nulls first."""
    return sorted(
        (row[column] for row in records(df.select(column))),
        key=lambda value: (value is not None, value),
    )


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_input_files(*dfs: DataFrame) -> set[str]:
    """Return the paths of the files that the DataFrames would scan."""
    return {path for df in dfs for path in df.inputFiles()}
