"""The daily pipeline, from the API to the warehouse."""

from pyspark.sql import DataFrame

from survey_lake.lake import Lake
from survey_lake.plans.ingest import DAILY_POLICY, IngestPolicy, ingest
from survey_lake.plans.publish import publish
from survey_lake.plans.rebuild import curate, normalize
from survey_lake.sources.api import ApiSource
from survey_lake.sources.warehouse import Warehouse
from survey_lake.streaming.zones import extend_raw, refresh_current


def run_daily(
    lake: Lake,
    api: ApiSource,
    runs: DataFrame,
    warehouse: Warehouse,
    policy: IngestPolicy = DAILY_POLICY,
    incremental: bool = False,
) -> DataFrame:
    """Ingest, normalize, curate and publish in one environment, and return the ingest report.

    Feed failures are reported without raising. A stage failure raises and stops downstream stages;
    stages share only persisted tables, so the failed stage can be rerun independently. An ``incremental``
    run produces the same tables but reads only the files that have landed since the previous run.
    """
    report = ingest(lake, api, runs, policy)
    if incremental:
        extend_raw(lake).awaitTermination()
        refresh_current(lake).awaitTermination()
    else:
        normalize(lake)
        curate(lake)
    publish(lake, warehouse)
    return report
