"""The ``survey_api`` Spark data source, which reads from the live API.

It returns one row with the ``body`` of each non-empty page of a complete day, plus one summary row per feed and day
with the last ``page`` read, the ``outcome``, ``n_requests`` and ``n_records``. The task that fetches a day buffers its
pages until it has determined the outcome, so response bodies are never shuffled.

Options: ``credentials`` (the path of a JSON file on the driver), ``first_day``, ``last_day``, ``connections``,
``max_pages``, and the fields of ``PageClient``, of which ``url`` is required.

``push_filters`` enables filter pushdown on ``day`` and ``feed_id``. Set it only for a DataFrame that is scanned once
by a single query: Spark 4.1 reuses the filtered reader for later scans of the same DataFrame.
"""

import json
import operator
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import fields
from datetime import date
from itertools import islice, product

from pyspark import cloudpickle
from pyspark.sql import datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from survey_lake.model import DATE, INT, LONG, TEXT, struct
from survey_lake.operators.paging import MAX_PAGES
from survey_lake.sources.http_client import (
    Credentials,
    PageClient,
    Transport,
    to_record_batches,
    read_credentials,
    send,
)

DEFAULT_CONNECTIONS = 32

_ROW_SCHEMA = struct(
    feed_id=LONG,
    day=DATE,
    page=INT,
    body=TEXT,
    outcome=TEXT,
    n_requests=LONG,
    n_records=LONG,
)
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, allowed: value in allowed,
}


class SurveyApi(DataSource):
    """Data source that reads API pages over a date range for every feed with credentials."""

    @classmethod
    def name(cls) -> str:
        return "survey_api"

    def schema(self) -> StructType:
        return _ROW_SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return (
            _FilterPushdownReader
            if json.loads(self.options.get("push_filters", "false"))
            else _SurveyApiReader
        )(self)

    def transport(self, feed_ids: Sequence[int]) -> Transport:
        """Return the transport a task uses for its feeds. Override to use a proxy or connection pool."""
        return send


class _SurveyApiReader(DataSourceReader):
    """Reader that splits all (feed, day) pairs into one contiguous partition per connection.

    The reader is serialized to every task, so it holds no per-feed state. Each partition has only its own credentials.
    """

    def __init__(self, source: SurveyApi) -> None:
        self._source, options = source, source.options
        provided_fields = [
            field for field in fields(PageClient) if field.name in options
        ]
        self._client = PageClient(
            **{
                f.name: (str if f.type is str else json.loads)(options[f.name])
                for f in provided_fields
            }
        )
        self._conditions: dict[str, list[Filter]] = {"feed_id": [], "day": []}

    def partitions(self) -> list[InputPartition]:
        options = self._source.options
        credentials = read_credentials(options["credentials"])
        first_ordinal, last_ordinal = (
            date.fromisoformat(options[name]).toordinal()
            for name in ("first_day", "last_day")
        )
        feed_ids = self._wanted("feed_id", sorted(credentials))
        days = self._wanted(
            "day", map(date.fromordinal, range(first_ordinal, last_ordinal + 1))
        )
        n_feed_days = len(feed_ids) * len(days)
        n_partitions = min(
            max(int(options.get("connections", DEFAULT_CONNECTIONS)), 1), n_feed_days
        )
        input_partitions = []
        for i in range(n_partitions):
            start, stop = (
                n_feed_days * i // n_partitions,
                n_feed_days * (i + 1) // n_partitions,
            )
            partition_credentials = {
                feed_id: credentials[feed_id]
                for feed_id in feed_ids[
                    start // len(days) : (stop - 1) // len(days) + 1
                ]
            }
            input_partitions.append(
                InputPartition(
                    (partition_credentials, days, start % len(days), stop - start)
                )
            )
        return input_partitions

    def read(self, partition: InputPartition | None) -> Iterator:
        # Spark still launches one task when there are no partitions.
        if partition is not None:
            credentials, days, offset, length = partition.value
            transport = self._source.transport(list(credentials))
            feed_days = islice(product(credentials, days), offset, offset + length)
            rows_per_day = (
                self._day(feed_id, credentials[feed_id], day, transport)
                for feed_id, day in feed_days
            )
            yield from to_record_batches(
                (row for rows in rows_per_day for row in rows),
                to_arrow_schema(_ROW_SCHEMA),
            )

    def _wanted(self, column: str, values: Iterable) -> list:
        conditions = self._conditions[column]
        return [
            value
            for value in values
            if all(
                _FILTER_OPERATORS[type(cond)](value, cond.value) for cond in conditions
            )
        ]

    def _day(
        self, feed_id: int, credentials: Credentials, day: date, transport: Transport
    ) -> list[dict]:
        max_pages = int(self._source.options.get("max_pages", MAX_PAGES))
        *prior_responses, last_response = self._client.fetch_day(
            credentials, day, max_pages, transport
        )
        outcome_by_count = {None: "malformed", 0: "complete"}
        outcome = (
            outcome_by_count.get(last_response["n_records"], "endless")
            if last_response["status"] == 200
            else "unanswered"
        )
        data_pages = (
            [page for page in prior_responses if page["n_records"]]
            if outcome == "complete"
            else []
        )
        totals = {
            "n_requests": len(prior_responses) + 1,
            "n_records": sum(page["n_records"] for page in data_pages),
        }
        summary_row = {"page": last_response["page"], "outcome": outcome, **totals}
        return [
            {"feed_id": feed_id, "day": day} | row for row in (*data_pages, summary_row)
        ]


class _FilterPushdownReader(_SurveyApiReader):
    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for condition in filters:
            if (
                type(condition) in _FILTER_OPERATORS
                and (column := condition.attribute[0]) in self._conditions
            ):
                self._conditions[column].append(condition)
            else:
                yield condition


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
