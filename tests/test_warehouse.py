"""Tests for reverting published tables to their previous load."""

import pytest
from pyspark.sql import functions as F

from survey_lake import cli
from survey_lake.sources.warehouse import CatalogWarehouse
from tests.compare import sorted_column_values, records

TABLE = "satisfaction_survey"
LOG = "satisfaction_survey_revisions"


def test_revert_restores_previous_data_and_schema(spark, tmp_path):
    warehouse = CatalogWarehouse(str(tmp_path), "reverted")
    argv = [
        "revert",
        "--environment",
        "stg",
        "--warehouse",
        str(tmp_path),
        "--schema",
        "reverted",
        "--table",
        TABLE,
    ]
    warehouse.replace("stg", TABLE, spark.range(1))
    warehouse.replace("stg", TABLE, spark.range(2))
    for expected in ([0], [0, 1]):
        assert cli.main(argv) == 0
        assert (
            sorted_column_values(warehouse.read(spark, "stg", TABLE), "id") == expected
        )

    warehouse.replace("stg", TABLE, spark.range(3).withColumn("newer", F.lit("x")))
    cli.main(argv)
    assert records(warehouse.read(spark, "stg", TABLE).orderBy("id")) == [
        {"id": 0},
        {"id": 1},
    ]


def test_revert_changes_nothing_if_any_table_lacks_complete_previous_load(
    spark, tmp_path
):
    warehouse = CatalogWarehouse(str(tmp_path), "unreverted")
    for n_rows in (1, 2):
        for table in (TABLE, LOG):
            warehouse.replace("stg", table, spark.range(n_rows))
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(
            "stg",
            LOG,
            spark.range(9).select(
                F.expr("if(id < 8, id, raise_error('disk full')) AS id")
            ),
        )
    with pytest.raises(FileNotFoundError, match="no earlier load"):
        warehouse.revert(spark, "stg", [TABLE, LOG])
    assert [warehouse.read(spark, "stg", table).count() for table in (TABLE, LOG)] == [
        2,
        2,
    ]
