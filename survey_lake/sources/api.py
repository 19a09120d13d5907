"""Read responses or records from the paginated API, either live or from a recording."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from os import PathLike, fspath
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from survey_lake.model import RESPONSES_SCHEMA
from survey_lake.operators.paging import (
    DAY,
    MAX_PAGES,
    PAGE,
    compute_day_outcomes,
    summarize_pages,
    extract_complete_records,
    explode_records,
)
from survey_lake.session import configure_session, materialize
from survey_lake.sources.api_table import DEFAULT_CONNECTIONS, SurveyApi
from survey_lake.sources.http_client import (
    Credentials,
    PageClient,
    Transport,
    fetch_days,
    send,
)

_log = logging.getLogger(__name__)


class ApiSource(Protocol):
    """Interface for the API sources used by ingestion."""

    max_pages: int
    days_per_request: int

    def responses(self, days: DataFrame, folder: str) -> DataFrame:
        """Return each response per ``feed_id`` and ``day`` exactly once, including failed attempts.

        The result must be identical on every read. A request covers the inclusive date range from ``day``
        to ``through`` and is keyed by ``day``.
        """


@dataclass(frozen=True)
class RecordedApi:
    """API source that replays a table of recorded responses."""

    recording: DataFrame
    max_pages: int = MAX_PAGES
    days_per_request: int = 1

    def responses(self, days: DataFrame, folder: str) -> DataFrame:
        """Return the recorded responses for each ``feed_id`` and ``day``."""
        return self.recording.join(days, list(DAY), "left_semi")


@dataclass(frozen=True)
class LiveApi:
    """API source that fetches over HTTP on the executors, with at most ``connections`` concurrent requests.

    The page count is unknown in advance, so days are fetched in parallel and each day's pages
    sequentially. Raising ``days_per_request`` greatly reduces requests for small feeds, but each range
    must fit within ``max_pages`` and lands atomically. Credentials are serialized in the task closure
    and never appear in a query plan or table.
    """

    client: PageClient
    credentials_of: Callable[[int], Credentials | None]
    connections: int = DEFAULT_CONNECTIONS
    max_pages: int = MAX_PAGES
    days_per_request: int = 1
    transport: Transport = send

    def responses(self, days: DataFrame, folder: str) -> DataFrame:
        """Fetch each ``feed_id`` and ``day`` and materialize the responses, overwriting ``folder``.

        Each day is fetched and written by the same task. If its executor is lost, the whole day is
        refetched, so pages from different fetches are never mixed.
        """
        fetch_partition = partial(
            fetch_days,
            client=self.client,
            credentials_of=self.credentials_of,
            max_pages=self.max_pages,
            transport=self.transport,
            schema=to_arrow_schema(RESPONSES_SCHEMA),
        )
        responses_df = (
            days.select(*DAY, "through")
            .repartition(self.connections, *DAY)
            .mapInArrow(fetch_partition, RESPONSES_SCHEMA)
        )
        return materialize(responses_df, folder, reuse=True)


class ApiScan(NamedTuple):
    """Result of an API scan.

    ``records`` has each ``record`` of a complete day as a JSON string, with its feed, day, page and ``position``.
    ``days`` has the ``outcome``, ``last_page``, ``n_requests`` and ``n_records`` of every feed and day.
    """

    records: DataFrame
    days: DataFrame


def scan(responses_df: DataFrame, folder: str, max_pages: int = MAX_PAGES) -> ApiScan:
    """Scan recorded responses and materialize each day's outcome in ``folder``, which must not exist.

    Outcomes are computed from small per-response summaries, and bodies are parsed without being shuffled.
    """
    days = materialize(
        compute_day_outcomes(summarize_pages(responses_df), max_pages), folder
    )
    return _log_scan_summary(
        ApiScan(extract_complete_records(responses_df, days), days.drop("answers")),
        folder,
    )


def scan_live(
    spark: SparkSession,
    client: PageClient,
    credentials: str | PathLike,
    days: tuple[date, date],
    folder: str,
    where: Column | str = "true",
    source: type[SurveyApi] = SurveyApi,
    **options: object,
) -> ApiScan:
    """Fetch a range of ``days`` once for all feeds in the ``credentials`` file, writing to a new ``folder``.

    ``where`` filters on ``feed_id`` and ``day``; its comparisons are pushed down, so excluded data is never requested.
    No shuffle is needed. Additional ``options`` are passed to the data source.
    """
    configure_session(spark).dataSource.register(source)
    reader_options = {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in asdict(client).items()
    }
    reader_options |= {
        "credentials": fspath(credentials),
        "first_day": days[0],
        "last_day": days[1],
        "push_filters": True,
    }
    pages_df = spark.read.load(format=source.name(), **reader_options, **options).where(
        where
    )
    exploded_df = materialize(explode_records(pages_df, keep_empty=True), folder)
    outcome_cols = (
        *DAY,
        "outcome",
        F.col("page").alias("last_page"),
        "n_requests",
        "n_records",
    )
    records_df = exploded_df.where("outcome IS NULL").select(
        *PAGE, "position", "record"
    )
    return _log_scan_summary(
        ApiScan(
            records_df, exploded_df.where("outcome IS NOT NULL").select(*outcome_cols)
        ),
        folder,
    )


def _log_scan_summary(result: ApiScan, folder: str) -> ApiScan:
    if n_incomplete := result.days.where("outcome != 'complete'").count():
        _log.warning(
            "%d days could not be read to their end; see %s", n_incomplete, folder
        )
    return result
