"""Tests for streaming jobs: incremental updates and recovery from mid-batch failures."""

import json
import os
import time
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from survey_lake.functions.times import BUSINESS_UTC_OFFSET
from survey_lake.model import RESPONSES_SCHEMA, REVISIONS_SCHEMA, SURVEYS_SCHEMA
from survey_lake.plans.rebuild import normalize
from survey_lake.sources import store as store_module
from survey_lake.sources.api import RecordedApi
from survey_lake.sources.landing import append_lines, read_lines
from survey_lake.sources.tables import ExportedTables
from survey_lake.streaming import monitors, zones
from tests.compare import (
    assert_same_rows,
    sorted_column_values,
    frame,
    records,
    parse_utc,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows, runs a streaming job to completion, and returns its store."""

    def run(store_factory, job, schema, rows):
        input_dir = str(tmp_path / "inbox")
        store = store_factory(spark, str(tmp_path / "store"))
        frame(spark, rows, schema).write.parquet(input_dir, "append")
        job(
            spark.readStream.schema(schema).parquet(input_dir), store
        ).awaitTermination()
        return store

    return run


def inject_commit_failure(monkeypatch, after_commit: bool) -> None:
    """Make the next commit fail, either before or just after it takes effect."""
    create_marker = store_module.create_marker

    def failing_create_marker(*args):
        monkeypatch.undo()
        if after_commit:
            create_marker(*args)
        raise OSError("stopped")

    monkeypatch.setattr(store_module, "create_marker", failing_create_marker)


def delivery(survey_id, rating, updated_at="2024-01-01", store_id=1):
    answered_at = parse_utc("2024-01-01 12:00:00")
    return {
        "id": survey_id,
        "rating_value": rating,
        "rating_lastUpdate": parse_utc(updated_at),
        "store_id": store_id,
        "rating_dateTime": answered_at,
    }


def test_daily_score_applies_updates_and_ignores_stale_records(deliver):
    def run_score_job(*rows):
        store = deliver(
            monitors.score_store, monitors.keep_daily_score, SURVEYS_SCHEMA, list(rows)
        )
        return {
            row["store_id"]: (row["n_answers"], row["score"])
            for row in records(store.read("scores"))
        }

    assert run_score_job(delivery(1, 0), delivery(2, 10, store_id=None)) == {
        1: (1, -100.0),
        None: (1, 100.0),
    }
    assert run_score_job(delivery(1, 8, "2024-06-01", store_id=None)) == {
        None: (2, 50.0)
    }
    assert run_score_job(delivery(1, 0), delivery(2, 99, "2024-06-01")) == {
        None: (1, 0.0)
    }


@pytest.mark.parametrize("after_commit", [False, True])
def test_alerts_are_written_exactly_once_after_commit_failure(
    deliver, monkeypatch, after_commit
):
    def run_alert_job(*rows):
        return sorted_column_values(
            deliver(
                monitors.alert_store,
                monitors.keep_detractor_alerts,
                SURVEYS_SCHEMA,
                list(rows),
            ).read("alerts"),
            "id",
        )

    assert run_alert_job(delivery(1, 0), delivery(1, 0), delivery(2, 9)) == [1]
    inject_commit_failure(monkeypatch, after_commit)
    with pytest.raises(StreamingQueryException):
        run_alert_job(delivery(1, 0, "2025-01-01"), delivery(3, 6))
    assert run_alert_job(delivery(3, 6), delivery(4, 1)) == [1, 3, 4]


def test_late_arriving_action_merges_two_sessions(deliver):
    def run_session_job(*actions):
        rows = [
            {
                "revisions_callOperator": "Ana",
                "satisfaction_survey_id": survey_id,
                "revisions_dateTime": f"2024-01-0{day_and_time}:00",
            }
            for survey_id, day_and_time in actions
        ]
        store = deliver(
            monitors.session_store,
            monitors.keep_operator_sessions,
            REVISIONS_SCHEMA,
            rows,
        )
        return [
            (row["n_actions"], row["n_surveys"])
            for row in records(store.read("sessions").orderBy("started_at"))
        ]

    assert run_session_job(
        (1, "1 23:10"), (1, "1 23:40"), (2, "2 00:40"), (3, "5 09:00")
    ) == [(2, 1), (1, 1), (1, 1)]
    assert run_session_job((2, "2 00:10"), (1, "1 23:10")) == [(4, 2), (1, 1)]


def test_streamed_raw_tables_match_rebuild_after_batch_replay(
    lake, awkward, monkeypatch
):
    first_batch, second_batch = (
        ExportedTables(lake.spark, awkward)
        .landing_lines()
        .randomSplit([1.0, 1.0], seed=1)
    )
    append_lines(first_batch, lake.landing)
    normalize(lake)
    zones.extend_raw(lake).awaitTermination()
    append_lines(second_batch, lake.landing)
    inject_commit_failure(monkeypatch, after_commit=True)
    with pytest.raises(StreamingQueryException):
        zones.extend_raw(lake).awaitTermination()
    zones.extend_raw(lake).awaitTermination()

    streamed_tables = lake.raw.read_all()
    normalize(lake)
    for name, rebuilt_df in lake.raw.read_all().items():
        assert_same_rows(streamed_tables[name], rebuilt_df)

    append_lines(first_batch, lake.landing)
    with pytest.raises(StreamingQueryException, match="has taken in 0 batches"):
        zones.extend_raw(lake).awaitTermination()


def test_polling_does_not_advance_cursor_to_incomplete_day(lake):
    today = (datetime.now(UTC) + BUSINESS_UTC_OFFSET).date()
    days = [today - timedelta(days=days_ago) for days_ago in (9, 8, 7, 6, 5, 4, 3, 1)]
    pages = [
        {
            "feed_id": 1,
            "day": day,
            "page": page,
            "attempt": 1,
            "status": 200,
            "body": body,
        }
        for day in days
        for page, body in ((1, '{"records": [{}]}'), (2, '{"records": []}'))
    ]
    lake.cursors.start(1, days[0])
    query = zones.poll_api(
        lake,
        RecordedApi(frame(lake.spark, pages, RESPONSES_SCHEMA)),
        every=timedelta(days=36_500),
    )
    while query.isActive and not Path(lake.path("progress/poll/commits/0")).exists():
        time.sleep(0.2)
    query.stop()
    assert sorted_column_values(lake.cursors.read(), "content") == [
        days[-2].isoformat()
    ]
    assert read_lines(lake.spark, lake.landing).count() == 7


def test_response_stream_tolerates_deleted_input_files_and_retains_only_open_days(
    lake, tmp_path, monkeypatch
):
    def ingest_pages(*pages):
        rows = [
            {
                "feed_id": 1,
                "day": date(2024, 1, day),
                "page": page,
                "attempt": 1,
                "status": 200,
                "body": body,
            }
            for day, page in pages
            for body in [json.dumps({"records": [{"id": day}] if page == 1 else []})]
        ]
        frame(lake.spark, rows, RESPONSES_SCHEMA).coalesce(1).write.parquet(
            str(input_dir), "append"
        )
        zones.stream_responses_to_landing(
            lake, str(input_dir), as_of=as_of_df
        ).awaitTermination()
        for path in input_dir.glob("*.parquet"):
            path.unlink()
        pending_days = [
            day.day
            for day in sorted_column_values(
                zones.open_days(lake).read("responses"), "day"
            )
        ]
        return sorted_column_values(lake.cursors.read(), "content"), pending_days

    input_dir = tmp_path / "inbox"
    as_of_df = frame(
        lake.spark,
        [{"feed_id": 1, "today": date(2024, 1, 9)}],
        "feed_id long, today date",
    )
    lake.cursors.start(1, date(2024, 1, 2))
    assert ingest_pages((1, 1), (2, 1), (2, 1), (3, 2), (4, 1), (4, 2)) == (
        ["2024-01-02"],
        [2, 3, 4, 4],
    )

    # Simulate a failure after the cursor advances but before the open days are persisted.
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            store_module.TableStore, "apply", Mock(side_effect=OSError("stopped"))
        )
        ingest_pages((2, 1), (2, 2), (3, 1), (6, 1))
    assert ingest_pages((5, 1), (5, 2)) == (["2024-01-05"], [5, 5, 6])
    landed_ids = [
        json.loads(line)["id"]
        for line in sorted_column_values(read_lines(lake.spark, lake.landing), "line")
    ]
    assert [survey_id for survey_id in landed_ids if survey_id != 4] == [
        2,
        3,
        5,
    ] and 4 in landed_ids


def test_file_with_old_modification_time_is_not_skipped(lake):
    Path(lake.landing).mkdir(parents=True)
    for survey_id, mtime in (
        (1, time.time()),
        (2, parse_utc("2001-01-01").timestamp()),
    ):
        path = Path(lake.landing, f"{survey_id}.json")
        path.write_text(f'{{"id": {survey_id}}}')
        os.utime(path, (mtime, mtime))
        zones.refresh_current(lake).awaitTermination()
    assert sorted_column_values(lake.surveys(), "id") == [1, 2]
