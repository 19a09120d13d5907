"""Load exported tables into a scratch lake so that jobs can be replayed against them."""

from pyspark.sql import DataFrame

from survey_lake.lake import Lake
from survey_lake.plans.ingest import build_runs
from survey_lake.plans.rebuild import curate
from survey_lake.sources.api import RecordedApi
from survey_lake.sources.landing import append_lines
from survey_lake.sources.tables import ExportedTables
from survey_lake.sources.warehouse import CatalogWarehouse


def create_lake_with_cursors(
    tables: ExportedTables,
) -> tuple[Lake, RecordedApi, DataFrame]:
    """Create a scratch lake with the exported cursors, and return it with the recorded API and each feed's next run."""
    lake = Lake.scratch(tables.spark)
    lake.cursors.save(tables.feed_cursors())
    return (
        lake,
        RecordedApi(tables.api_pages()),
        build_runs(tables.feed_cursors(), "run_at"),
    )


def create_lake_with_landing(tables: ExportedTables) -> Lake:
    """Create a scratch lake with the exported lines in its landing folder."""
    lake = Lake.scratch(tables.spark)
    append_lines(tables.landing_lines(), lake.landing)
    return lake


def create_lake_with_raw(tables: ExportedTables) -> Lake:
    """Create a scratch lake with the exported raw tables in its raw zone."""
    lake = Lake.scratch(tables.spark)
    lake.raw.replace(
        {"surveys": tables.raw_surveys(), "revisions": tables.raw_revisions()}
    )
    return lake


def create_lake_with_current(tables: ExportedTables) -> Lake:
    """Create a scratch lake whose current zone is curated directly from the exported raw tables."""
    lake = Lake.scratch(tables.spark)
    curate(lake, {"surveys": tables.raw_surveys(), "revisions": tables.raw_revisions()})
    return lake


def create_scratch_warehouse(lake: Lake) -> CatalogWarehouse:
    """Create an isolated warehouse for a single scratch lake."""
    return CatalogWarehouse(
        lake.path("warehouse"), name=lake.root.rpartition("/")[2].replace("-", "_")
    )
