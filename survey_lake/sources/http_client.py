"""HTTP client for the survey API. Runs inside Spark tasks, fetching one feed and day at a time."""

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from http.client import HTTPException
from os import PathLike
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle

# Status code and body; both are None if no response was received.
HttpResponse = tuple[int | None, str | None]
Transport = Callable[[Request, float], HttpResponse]

# Query parameters sent with every request: the survey type and oldest-first ordering.
FIXED_PARAMETERS = {"type": "6", "order_by": "older"}

# A task flushes buffered responses to Spark on reaching either limit. The byte limit is approximate.
_MAX_BATCH_BYTES = 16 << 20
_MAX_BATCH_ROWS = 1_000


@dataclass(frozen=True)
class Credentials:
    """A feed's API key and token. Both are excluded from the repr to keep them out of logs."""

    api_key: str = field(repr=False)
    token: str = field(repr=False)


def read_credentials(path: str | PathLike) -> dict[int, Credentials]:
    """Load credentials by feed ID from a JSON file of the form ``{"<feed>": {"api_key": ..., "token": ...}}``."""
    return {
        int(feed_id): Credentials(**entry)
        for feed_id, entry in json.loads(Path(path).read_text()).items()
    }


def send(request: Request, timeout: float) -> HttpResponse:
    """Send a request. Errors are returned as responses because exception messages may leak the URL's token."""
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except HTTPError as error:
        error.close()
        return error.code, None
    except (OSError, HTTPException, UnicodeDecodeError):
        return None, None


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _count_records(body: str | None) -> int | None:
    """Return the record count, or None unless the body is a JSON object whose ``records`` is a list of objects."""
    try:
        records = json.loads(body, parse_constant=_reject_json_constant)["records"]
    except (ValueError, TypeError, KeyError, RecursionError):
        return None
    return (
        len(records)
        if isinstance(records, list)
        and all(isinstance(record, dict) for record in records)
        else None
    )


@dataclass(frozen=True)
class PageClient:
    """Client for the paginated survey API.

    ``parameters`` adds query filters such as ``with_comments``. Set ``exclusive_end`` if the API
    treats ``date_to`` as exclusive.
    """

    url: str
    key_header: str = "x-api-key"
    page_size: int = 10_000
    max_attempts: int = 5
    timeout_seconds: float = 60.0
    backoff_seconds: float = 1.0
    parameters: Mapping[str, str] = field(default_factory=dict)
    exclusive_end: bool = False

    def request(
        self,
        credentials: Credentials,
        day: date,
        page: int,
        end_day: date | None = None,
    ) -> Request:
        """Build the GET request for one page of ``day``, or of the inclusive range from ``day`` to ``end_day``."""
        query_params = {
            **FIXED_PARAMETERS,
            **self.parameters,
            "token": credentials.token,
            "date_from": day.isoformat(),
            "date_to": (
                (end_day or day) + timedelta(days=self.exclusive_end)
            ).isoformat(),
            "rows_limit": self.page_size,
            "page": page,
        }
        request = Request(
            f"{self.url}{'&' if '?' in self.url else '?'}{urlencode(query_params)}"
        )
        request.add_header("Content-Type", "application/x-www-form-urlencoded")
        # Do not forward the API key on redirects, which could leak it to another host.
        request.add_unredirected_header(self.key_header, credentials.api_key)
        return request

    def fetch_day(
        self,
        credentials: Credentials,
        day: date,
        max_pages: int,
        transport: Transport = send,
        end_day: date | None = None,
    ) -> Iterator[dict]:
        """Paginate through a day or date range, yielding every response and stopping after a page with no records.

        Failed requests are retried with exponential backoff, up to ``max_attempts`` attempts in total.
        """
        for page in range(1, max_pages + 1):
            for attempt in range(1, self.max_attempts + 1):
                if attempt > 1:
                    time.sleep(self.backoff_seconds * 2 ** (attempt - 2))
                status, body = transport(
                    self.request(credentials, day, page, end_day), self.timeout_seconds
                )
                n_records = _count_records(body) if status == 200 else None
                yield {
                    "page": page,
                    "attempt": attempt,
                    "status": status,
                    "body": body,
                    "n_records": n_records,
                }
                if status == 200:
                    break
            if not n_records:
                return


def fetch_days(
    batches: Iterator[pa.RecordBatch],
    client: PageClient,
    credentials_of: Callable[[int], Credentials | None],
    max_pages: int,
    transport: Transport,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Fetch each feed's date range. Feeds without credentials are skipped so that they do not fail other feeds."""
    responses = (
        feed_range | response
        for batch in batches
        for feed_range in batch.to_pylist()
        if (credentials := credentials_of(feed_range["feed_id"]))
        for response in client.fetch_day(
            credentials, feed_range["day"], max_pages, transport, feed_range["through"]
        )
    )
    return to_record_batches(responses, schema)


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches bounded by row count and total ``body`` size."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row.get("body") or "")
        if buffer_size >= _MAX_BATCH_BYTES or len(buffer) == _MAX_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
