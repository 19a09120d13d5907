"""Publish: overwrite the warehouse tables with the lake's current tables."""

from collections.abc import Sequence
from functools import partial

from survey_lake.lake import Lake
from survey_lake.session import run_concurrently
from survey_lake.sources.warehouse import Warehouse

# Maps each warehouse table to its source table in the current zone.
PUBLISHED_TABLES = {
    "satisfaction_survey": "surveys",
    "satisfaction_survey_revisions": "revisions",
}


def publish(
    lake: Lake, warehouse: Warehouse, tables: Sequence[str] = tuple(PUBLISHED_TABLES)
) -> None:
    """Load the current tables into the warehouse schema for the lake's environment.

    The loads are independent: a failed load does not stop the other and can be retried on its own.
    """
    current_tables = lake.current.read_all()
    load_tasks = [
        partial(
            warehouse.replace,
            lake.environment,
            table,
            current_tables[PUBLISHED_TABLES[table]],
        )
        for table in tables
    ]
    run_concurrently(lake.spark, *load_tasks)
