"""Tests for ingestion: fetch windows, failure handling and recovery from interrupted runs."""

import json
import random
from datetime import date
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import functions as F

from survey_lake.model import RESPONSES_SCHEMA
from survey_lake.operators.fetch_windows import with_next_window
from survey_lake.plans import ingest as job
from survey_lake.sources.api import LiveApi, RecordedApi, scan
from survey_lake.sources.http_client import Credentials, PageClient
from survey_lake.sources.landing import read_lines, stamped_lines
from tests.compare import (
    assert_same_rows,
    sorted_column_values,
    frame,
    records,
    parse_utc,
)

ONE = '{"records": [{"id": 1}]}'
EMPTY = '{"records": []}'


def recording(spark, responses: dict[tuple[int, int], list]) -> RecordedApi:
    """Build a RecordedApi from pages keyed by (feed, day of January), each a body or a list of (status, body) pairs."""
    rows = [
        {
            "feed_id": feed,
            "day": date(2024, 1, day),
            "page": page,
            "attempt": attempt,
            "status": status,
            "body": body,
        }
        for (feed, day), pages in responses.items()
        for page, attempts in enumerate(pages, 1)
        for attempt, (status, body) in enumerate(
            [(200, attempts)] if isinstance(attempts, str) else attempts, 1
        )
    ]
    return RecordedApi(frame(spark, rows, RESPONSES_SCHEMA))


def start(lake, cursors: dict[int, str | None], run_time: str):
    feeds_df = frame(
        lake.spark,
        [{"feed_id": k, "content": v} for k, v in cursors.items()],
        "feed_id bigint, content string",
    )
    lake.cursors.save(feeds_df)
    return job.build_runs(feeds_df, F.lit(parse_utc(run_time)))


def read_stored_cursors(lake) -> dict[int, str]:
    return {row["feed_id"]: row["content"] for row in records(lake.cursors.read())}


def landed(lake) -> list[str]:
    return sorted_column_values(read_lines(lake.spark, lake.landing), "line")


def test_window_starts_at_cursor_and_is_capped_at_five_days_or_today(spark):
    cases = [
        ("2024-01-01", date(2024, 1, 20), date(2024, 1, 1), date(2024, 1, 6)),
        (
            "2024-01-19|note\n2023-01-01",
            date(2024, 1, 20),
            date(2024, 1, 19),
            date(2024, 1, 20),
        ),
        ("2024-02-26\r\n", date(2024, 3, 10), date(2024, 2, 26), date(2024, 3, 2)),
        ("2024-01-25", date(2024, 1, 20), date(2024, 1, 25), date(2024, 1, 20)),
        ("2024-02-30", date(2024, 3, 10), None, None),
    ]
    expected = [
        dict(zip(("content", "today", "date_from", "date_to"), case)) for case in cases
    ]
    assert_same_rows(
        with_next_window(frame(spark, expected, "content string, today date")), expected
    )


def test_window_span_includes_lookback(spark):
    feeds_df = frame(
        spark,
        [{"content": "2024-01-10", "today": date(2024, 1, 20)}],
        "content string, today date",
    )
    [window] = records(with_next_window(feeds_df, lookback_days=2))
    assert (window["date_from"], window["date_to"]) == (
        date(2024, 1, 8),
        date(2024, 1, 13),
    )
    with pytest.raises(ValueError, match="longer than the lookback"):
        with_next_window(feeds_df, lookback_days=5)


@pytest.mark.parametrize(("days_per_request", "n_requests"), [(1, 12), (4, 4), (6, 2)])
def test_batching_days_returns_same_records_in_fewer_requests(
    lake, days_per_request, n_requests
):
    def stub_transport(request, timeout):
        query = dict(parse_qsl(urlsplit(request.full_url).query))
        days = range(int(query["date_from"][-2:]), int(query["date_to"][-2:]) + 1)
        return 200, json.dumps(
            {"records": [{"id": day} for day in days if query["page"] == "1"]}
        )

    # The URL and credentials are dummy values.
    client = PageClient("https://surveys.invalid/")
    credentials = {1: Credentials("made-up", "made-up")}
    api = LiveApi(
        client,
        credentials.get,
        connections=2,
        days_per_request=days_per_request,
        transport=stub_transport,
    )
    report = job.ingest(
        lake, api, start(lake, {1: "2024-01-01"}, "2024-01-20 06:00:00")
    )
    assert sorted_column_values(report, "n_requests") == [n_requests]
    assert [json.loads(line)["id"] for line in landed(lake)] == [1, 2, 3, 4, 5, 6]
    assert read_stored_cursors(lake) == {1: "2024-01-06"}


def test_feed_failures_are_isolated_and_report_a_reason(lake):
    responses = {
        (1, 1): [[(500, ONE), (200, ONE), (200, EMPTY)], ONE, EMPTY, ONE],
        (2, 1): [EMPTY],
        (3, 1): [ONE, [(500, EMPTY), (None, None)]],
        (4, 1): [ONE] * 24 + [EMPTY],
        (5, 1): [ONE, '{"message": "expired"}'],
        (6, 1): [ONE] * 23 + [EMPTY],
    }
    cursors = dict.fromkeys(range(1, 7), "2024-01-01\n") | {
        7: None,
        8: "soon",
        9: "2024-01-05",
    }
    api = recording(lake.spark, responses | {(feed, 2): [EMPTY] for feed in cursors})
    report = job.ingest(lake, api, start(lake, cursors, "2024-01-02 06:00:00"))

    outcomes = {
        row["feed_id"]: (row["failure"], row["n_requests"], row["n_landed"])
        for row in records(report)
    }
    assert outcomes == {
        1: (None, 5, 2),
        2: (None, 2, 0),
        3: ("unanswered", 4, 0),
        4: ("endless", 25, 0),
        5: ("malformed", 3, 0),
        6: (None, 25, 23),
        7: ("bad_cursor", 0, 0),
        8: ("bad_cursor", 0, 0),
        9: ("reversed_window", 0, 0),
    }
    assert len(landed(lake)) == 25
    advanced_cursors = dict.fromkeys([1, 2, 6], "2024-01-02")
    assert (
        read_stored_cursors(lake)
        == {feed: text for feed, text in cursors.items() if text} | advanced_cursors
    )


def test_records_land_as_json_lines_preserving_types_and_unknown_fields(lake):
    body = json.dumps(
        {"records": [{"amount": 100}, {"amount": 100.0, "new": {"a": ["x\ny"]}}]},
        indent=2,
    )
    job.ingest(
        lake,
        recording(lake.spark, {(1, 1): [body, EMPTY]}),
        start(lake, {1: "2024-01-01"}, "2024-01-01 06:00:00"),
    )
    metadata = (
        '"datalog":"2024-01-01T06:00:00.000Z","_feed_id":1,"_feed_day":"2024-01-01"}'
    )
    assert landed(lake) == [
        '{"amount":100,' + metadata,
        '{"amount":100.0,"new":{"a":["x\\ny"]},' + metadata,
    ]
    cursor_files = Path(lake.path("cursors")).glob("cursors/layer=b/*.csv")
    assert "".join(path.read_text() for path in cursor_files) == "1|2024-01-01\n"


def test_preserves_numeric_literals_and_escapes_verbatim(lake):
    payloads = [
        f'{{"amount":{n}}}'
        for n in (
            "-0",
            "1234567890123456.785",
            "1E+2",
            "1e400",
            "2.6749999999999999999",
        )
    ]
    payloads += [r'{"text":"\u00E9\/\ud800 ]}"}']
    api = recording(
        lake.spark, {(1, 1): [f'{{"records": [{", ".join(payloads)}]}}', EMPTY]}
    )
    report = job.ingest(
        lake, api, start(lake, {1: "2024-01-01"}, "2024-01-01 06:00:00")
    )
    assert [line.partition(',"datalog"')[0] + "}" for line in landed(lake)] == payloads
    assert sorted_column_values(report, "n_appended") == [6]


@pytest.mark.parametrize(
    ("condition", "copies", "n_appended"),
    [("feed_id = 1", 1, 1), ("feed_id = 2", 2, 2)],
)
def test_cursors_do_not_advance_when_write_reconciliation_fails(
    lake, monkeypatch, condition, copies, n_appended
):
    def faulty_stamped_lines(fetched_df):
        return stamped_lines(fetched_df.where(condition)).withColumn(
            "copy", F.explode(F.lit([0] * copies))
        )

    monkeypatch.setattr(job, "stamped_lines", faulty_stamped_lines)
    cursors = dict.fromkeys([1, 2, 3], "2024-01-01")
    api = recording(
        lake.spark,
        {(1, 1): [ONE, EMPTY], (1, 2): [EMPTY], (2, 1): [ONE, EMPTY], (2, 2): [EMPTY]},
    )
    report = job.ingest(lake, api, start(lake, cursors, "2024-01-02 06:00:00"))
    outcomes = sorted(
        (row["failure"], row["ok"], row["n_appended"]) for row in records(report)
    )
    assert outcomes == [
        (failure, False, n_appended)
        for failure in ("miscounted", "miscounted", "unanswered")
    ]
    assert read_stored_cursors(lake) == cursors


def test_cursor_does_not_advance_when_landing_write_fails(lake, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    runs_df = start(lake, {1: "2024-01-01"}, "2024-01-02 06:00:00")
    monkeypatch.setattr(job, "append_lines", raise_disk_full)
    with pytest.raises(OSError):
        job.ingest(
            lake,
            recording(lake.spark, {(1, 1): [ONE, EMPTY], (1, 2): [EMPTY]}),
            runs_df,
        )
    assert read_stored_cursors(lake) == {1: "2024-01-01"}


def test_interrupted_backfill_resumes_with_new_batch_per_run(lake):
    runs_df = start(lake, {1: "2024-01-01"}, "2024-01-13 06:00:00")
    responses = {(1, day): [ONE, EMPTY] for day in range(1, 14)}
    interrupted_report = job.catch_up(
        lake, recording(lake.spark, responses | {(1, 9): []}), runs_df
    )
    assert sorted_column_values(interrupted_report, "failed_day") == [
        None,
        date(2024, 1, 9),
    ]
    assert read_stored_cursors(lake) == {1: "2024-01-06"}

    retry_df = job.build_runs(runs_df, F.lit(parse_utc("2024-01-13 07:00:00")))
    assert sorted_column_values(
        job.catch_up(lake, recording(lake.spark, responses), retry_df), "n_landed"
    ) == [3, 6]
    assert read_stored_cursors(lake) == {1: "2024-01-13"}
    assert len({json.loads(line)["datalog"] for line in landed(lake)}) == 3


def test_lookback_never_rewinds_cursor(lake):
    runs_df = start(lake, {1: "2024-01-03"}, "2024-01-04 06:00:00")
    api = recording(lake.spark, {(1, 1): [ONE, EMPTY], (1, 4): [ONE, EMPTY]})
    job.ingest(
        lake, api, runs_df, job.IngestPolicy(lookback_days=2, whole_window=False)
    )
    assert len(landed(lake)) == 1
    assert read_stored_cursors(lake) == {1: "2024-01-03"}


def test_imports_single_feed_cursor_file(lake, tmp_path):
    path = tmp_path / "last.csv"
    path.write_text("2024-01-03|manual\n2023-01-01\n")
    lake.cursors.start(1, date(2024, 1, 1))
    lake.cursors.adopt(2, str(path))
    assert read_stored_cursors(lake) == {1: "2024-01-01", 2: "2024-01-03"}
    path.write_text("soon\n")
    with pytest.raises(ValueError, match="does not begin with a date"):
        lake.cursors.adopt(3, str(path))


def test_invalid_cursor_text_is_preserved_verbatim(lake):
    # Fuzz the cursor store with randomly generated invalid values.
    rng = random.Random(0)
    cursors = {
        feed: "".join(rng.choices(' \t\r\n|"\\#a😀\ufeff\0', k=rng.randrange(6)))
        for feed in range(3000)
    }
    start(lake, cursors, "2024-01-01 06:00:00")
    assert {
        feed: (text, cursors[feed])
        for feed, text in read_stored_cursors(lake).items()
        if text != cursors[feed]
    } == {}
    assert lake.cursors.read().count() == len(cursors)


def test_scan_reports_every_skipped_day(spark, tmp_path, caplog):
    responses = {
        (1, 1): [ONE, EMPTY],
        (1, 2): [ONE],
        (1, 3): [ONE, '{"records": [7]}'],
        (1, 4): [ONE] * 24,
    }
    result = scan(recording(spark, responses).recording, str(tmp_path / "days"))
    assert sorted_column_values(result.records, "day") == [date(2024, 1, 1)]
    assert "3 days could not be read" in caplog.text
    outcomes = sorted_column_values(
        spark.read.parquet(str(tmp_path / "days")), "outcome"
    )
    assert outcomes == ["complete", "endless", "malformed", "unanswered"]
