"""End-to-end CLI tests, from an empty lake to published tables."""

import json
from datetime import date

import pytest

from survey_lake import cli
from survey_lake.lake import Lake
from survey_lake.model import RESPONSES_SCHEMA
from survey_lake.sources.api import RecordedApi
from tests.compare import sorted_column_values, frame


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: cli.main(
        [*map(str, args), "--root", str(tmp_path), "--environment", "prd"]
    )


@pytest.fixture
def source(tmp_path):
    # Use dummy credentials and an unreachable URL.
    credentials_path = tmp_path / "credentials.json"
    credentials_path.write_text(
        json.dumps({"1": {"api_key": "made-up", "token": "made-up"}})
    )
    return [
        "--url",
        "https://surveys.invalid/",
        "--credentials",
        credentials_path,
        "--now",
        "2024-01-01T06:00:00",
    ]


def test_daily_pipeline_and_maintenance_commands(
    spark, run, source, tmp_path, monkeypatch, capsys
):
    bodies = [
        '{"records": [{"id": 7, "rating": {"lastUpdate": "2024-01-01"}}]}',
        '{"records": []}',
    ]
    pages = [
        {
            "feed_id": 1,
            "day": date(2024, 1, 1),
            "page": page,
            "attempt": 1,
            "status": 200,
            "body": body,
        }
        for page, body in enumerate(bodies, 1)
    ]
    monkeypatch.setattr(
        cli, "_api", lambda args: RecordedApi(frame(spark, pages, RESPONSES_SCHEMA))
    )
    assert run("start-feed", 1, "--day", "2024-01-01") == 0
    assert (
        run("daily", *source, "--warehouse", tmp_path / "warehouse", "--schema", "cli")
        == 0
    )
    assert "ok: 1 runs, 2 requests, 1 records appended" in capsys.readouterr().out
    assert sorted_column_values(spark.table("cli_prd.satisfaction_survey"), "id") == [7]
    assert (
        run(
            "publish",
            "--warehouse",
            tmp_path / "warehouse",
            "--schema",
            "cli",
            "--describe",
        )
        == 0
    )
    assert capsys.readouterr().out.count("|satisfaction_survey") >= 44

    assert (
        run("refresh")
        == run("vacuum")
        == run("compact", "--output", tmp_path / "compacted")
        == 0
    )
    assert run("quarantine", "--output", tmp_path / "sorted") == 0
    assert (tmp_path / "compacted" / "batch_date=2024-01-01").is_dir()
    assert not (tmp_path / "stg").exists()
    assert run("normalize", "--lines", tmp_path / "sorted" / "clean") == 0
    assert Lake(spark, str(tmp_path), "prd").raw.read("surveys").count() == 1


def test_ingest_fails_for_feed_without_credentials(run, source, capsys):
    run("start-feed", 2, "--day", "2024-01-01")
    assert run("ingest", *source) == cli.SOME_FEEDS_FAILED
    assert "unanswered: 1 runs, 0 requests" in capsys.readouterr().out


def test_lists_and_runs_named_queries(spark, small, tmp_path, capsys):
    cli.main(["list"])
    assert "score_by_store_month" in capsys.readouterr().out
    cli.main(
        ["query", "batch_gaps", "--tables", small, "--output", str(tmp_path / "gaps")]
    )
    assert spark.read.parquet(str(tmp_path / "gaps")).count() > 0
