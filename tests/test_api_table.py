"""Tests for the survey API Spark data source, using a stub transport and dummy credentials."""

import json
import re
import sys
from datetime import date
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import cloudpickle

from survey_lake.operators.paging import explode_records
from survey_lake.sources.api import scan_live
from survey_lake.sources.api_table import SurveyApi
from survey_lake.sources.http_client import PageClient
from tests.compare import sorted_column_values, get_physical_plan, records

FULL = (200, '{"records": [{"id": 1}, {"amount": 1e400}]}')
EMPTY = (200, '{"records": []}')
# Each feed returns the same response sequence for every day, then repeats the last response indefinitely.
RESPONSES_BY_FEED = {
    1: [FULL, (500, EMPTY[1]), FULL, EMPTY],
    2: [FULL, (None, None)],
    3: [FULL, (200, '{"records": [7]}')],
    4: [FULL],
    5: [EMPTY],
}
CLIENT = PageClient("https://surveys.invalid/", max_attempts=2, backoff_seconds=0)


class StubApi(SurveyApi):
    """API stub that writes a marker file for each requested feed and day."""

    def transport(self, feeds):
        def handle_request(request, timeout):
            query = dict(parse_qsl(urlsplit(request.full_url).query))
            feed = int(query["token"].removeprefix("made-up-"))
            assert feed in feeds
            with Path(self.options["credentials"]).with_name(
                f"asked-{feed}-{query['date_from']}"
            ).open("a") as log:
                log.write(".")
                return RESPONSES_BY_FEED[feed][: log.tell()][-1]

        return handle_request


cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture
def credentials(tmp_path):
    path = tmp_path / "credentials.json"
    path.write_text(
        json.dumps(
            {
                feed: {"api_key": "made-up", "token": f"made-up-{feed}"}
                for feed in RESPONSES_BY_FEED
            }
        )
    )
    return path


def test_scan_returns_records_for_complete_days_and_outcomes_for_all_days(
    spark, credentials, tmp_path, caplog
):
    day = date(2024, 1, 1)
    result = scan_live(
        spark,
        CLIENT,
        credentials,
        (day, day),
        str(tmp_path / "out"),
        source=StubApi,
        max_pages=4,
    )
    assert sorted(tuple(row.values()) for row in records(result.days.drop("day"))) == [
        (1, "complete", 3, 4, 4),
        (2, "unanswered", 2, 3, 0),
        (3, "malformed", 2, 2, 0),
        (4, "endless", 4, 4, 0),
        (5, "complete", 1, 1, 0),
    ]
    payloads = '{"id":1}', '{"amount":1e400}'
    expected = [
        (1, day, page, position, payload)
        for page in (1, 2)
        for position, payload in enumerate(payloads, 1)
    ]
    assert sorted(tuple(row.values()) for row in records(result.records)) == expected
    assert "3 days could not be read" in caplog.text


@pytest.mark.parametrize(
    ("where", "asked", "n_days"),
    [
        (
            "day > '2024-02-27' AND day <= '2024-02-29' AND feed_id IN (1, 9) AND day(day) = 29",
            ["02-28", "02-29"],
            1,
        ),
        ("day = '2030-01-01'", [], 0),
    ],
)
def test_filter_pushdown_prunes_days_and_feeds(
    spark, credentials, tmp_path, where, asked, n_days
):
    date_range = date(2024, 1, 1), date(2024, 12, 31)
    result = scan_live(
        spark, CLIENT, credentials, date_range, str(tmp_path / "out"), where, StubApi
    )
    assert sorted(path.name for path in tmp_path.glob("asked-*")) == [
        f"asked-1-2024-{day}" for day in asked
    ]
    assert result.days.count() == n_days


def test_loaded_table_can_be_rescanned_and_avoids_shuffle(spark, credentials):
    spark.dataSource.register(StubApi)
    options = {
        "url": CLIENT.url,
        "first_day": "2024-01-01",
        "last_day": "2024-01-01",
        "max_attempts": 1,
    }
    pages_df = spark.read.load(
        format="survey_api", credentials=str(credentials), connections=2, **options
    )
    assert sorted_column_values(pages_df.where("feed_id = 5"), "feed_id") == [5]
    assert set(sorted_column_values(pages_df, "feed_id")) == set(RESPONSES_BY_FEED)
    plan = get_physical_plan(explode_records(pages_df))
    assert "Exchange" not in plan and "made-up" not in plan


class EmptyApi(SurveyApi):
    """API stub that returns an empty page for every feed and day."""

    def transport(self, feeds):
        return lambda request, timeout: EMPTY


def make_reader(tmp_path, n_feeds: int, n_days: int, connections: int):
    path = tmp_path / "credentials.json"
    path.write_text(
        json.dumps(
            {
                feed: {"api_key": "made-up", "token": f"<feed {feed}>"}
                for feed in range(n_feeds)
            }
        )
    )
    options = {
        "url": CLIENT.url,
        "first_day": "2024-01-01",
        "last_day": f"2024-01-{n_days:02}",
    }
    source = EmptyApi(
        options | {"credentials": str(path), "connections": str(connections)}
    )
    return source.reader(source.schema())


@pytest.mark.parametrize(
    ("n_feeds", "n_days", "connections"), [(100, 3, 7), (2, 10, 6), (3, 1, 8)]
)
def test_serialized_task_contains_only_credentials_for_its_feeds(
    tmp_path, n_feeds, n_days, connections
):
    reader = make_reader(tmp_path, n_feeds, n_days, connections)
    all_feed_days = []
    for partition in reader.partitions():
        feed_days = [
            (row["feed_id"], row["day"].day)
            for batch in reader.read(partition)
            for row in batch.to_pylist()
        ]
        serialized_feed_ids = re.findall(
            rb"<feed (\d+)>", cloudpickle.dumps((reader, partition))
        )
        assert set(map(int, serialized_feed_ids)) == {feed for feed, _ in feed_days}
        all_feed_days += feed_days
    assert all_feed_days == [
        (feed, day) for feed in range(n_feeds) for day in range(1, n_days + 1)
    ]


def test_reader_limits_rows_per_batch(tmp_path):
    reader = make_reader(tmp_path, n_feeds=250, n_days=10, connections=1)
    batch_sizes = [
        batch.num_rows
        for partition in reader.partitions()
        for batch in reader.read(partition)
    ]
    assert sum(batch_sizes) == 2_500 and max(batch_sizes) <= 1_000
