"""Tests for the HTTP client, using stubbed responses and dummy credentials."""

import io
from datetime import date
from email.message import Message
from urllib.parse import parse_qsl, urlsplit
from urllib.request import HTTPSHandler, build_opener, install_opener
from urllib.response import addinfourl

import pytest

from survey_lake.sources import http_client
from survey_lake.sources.http_client import Credentials, PageClient

CREDENTIALS = Credentials(api_key="made-up-key", token="made-up-token")
CLIENT = PageClient(
    "https://surveys.invalid/ratings", max_attempts=3, parameters={"with_comments": "1"}
)
FULL = (200, '{"records": [{"comment": "não"}]}')
EMPTY = (200, '{"records": []}')


class FakeTransport(HTTPSHandler):
    """Fake HTTPS handler that returns the configured responses in order, then repeats the last one."""

    def __init__(self):
        super().__init__()
        self.replies = []
        self.requests = []
        self.pauses = []

    def https_open(self, request):
        stub_response = self.replies[min(len(self.requests), len(self.replies) - 1)]
        self.requests.append(request)
        if isinstance(stub_response, Exception):
            raise stub_response
        status, body = stub_response
        headers = Message()
        headers["Location"] = "https://elsewhere.invalid/"
        response = addinfourl(
            io.BytesIO(body.encode()), headers, request.full_url, status
        )
        response.msg = ""
        return response

    def fetch(self, *stub_responses, max_pages=24):
        self.replies = stub_responses
        responses = CLIENT.fetch_day(CREDENTIALS, date(2024, 1, 2), max_pages)
        return [
            (response["page"], response["attempt"], response["status"])
            for response in responses
        ]


@pytest.fixture
def service(monkeypatch):
    transport = FakeTransport()
    monkeypatch.setattr(http_client.time, "sleep", transport.pauses.append)
    install_opener(build_opener(transport))
    yield transport
    install_opener(None)


def test_paginates_until_empty_page(service):
    assert service.fetch(FULL, FULL, EMPTY) == [(1, 1, 200), (2, 1, 200), (3, 1, 200)]
    request = service.requests[1]
    assert (request.get_method(), request.timeout) == ("GET", CLIENT.timeout_seconds)
    assert request.get_header("X-api-key") == "made-up-key"
    assert dict(parse_qsl(urlsplit(request.full_url).query)) == {
        "type": "6",
        "token": "made-up-token",
        "date_from": "2024-01-02",
        "date_to": "2024-01-02",
        "rows_limit": "10000",
        "page": "2",
        "order_by": "older",
        "with_comments": "1",
    }


def test_exclusive_end_sets_date_to_to_next_day():
    request = PageClient("https://surveys.invalid/?v=2", exclusive_end=True).request(
        CREDENTIALS, date(2024, 2, 29), 1
    )
    query = dict(parse_qsl(urlsplit(request.full_url).query))
    assert (query["v"], query["date_from"], query["date_to"]) == (
        "2",
        "2024-02-29",
        "2024-03-01",
    )


def test_retries_errors_and_timeouts_with_backoff(service):
    assert service.fetch((500, ""), TimeoutError(), EMPTY) == [
        (1, 1, 500),
        (1, 2, None),
        (1, 3, 200),
    ]
    assert service.pauses == [1.0, 2.0]


def test_stops_retrying_after_max_attempts(service):
    assert service.fetch((503, "")) == [(1, 1, 503), (1, 2, 503), (1, 3, 503)]


def test_pagination_stops_at_max_pages(service):
    assert len(service.fetch(FULL, max_pages=5)) == 5


@pytest.mark.parametrize(
    "body", ['{"records": null}', '{"records"', "[]", '{"message": "expired"}']
)
def test_pagination_stops_on_body_without_records(service, body):
    assert service.fetch((200, body), FULL) == [(1, 1, 200)]


def test_credentials_do_not_leak_in_repr_or_redirects(service):
    service.fetch((302, ""), EMPTY)
    redirect_request = service.requests[1]
    assert "made-up" not in repr(CREDENTIALS) + redirect_request.full_url + str(
        redirect_request.header_items()
    )
