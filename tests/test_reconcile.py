"""Test reconciliation on a lake with deliberately corrupted zones."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from survey_lake import cli
from survey_lake.plans import reconcile
from survey_lake.plans.ingest import ingest, build_runs
from survey_lake.plans.rebuild import curate, normalize
from survey_lake.plans.retract import retract
from survey_lake.sources.store import TableChange
from tests.compare import assert_same_rows, get_input_files, records, parse_utc
from tests.test_ingest import EMPTY, ONE, recording, start, read_stored_cursors


def write_landing_file(lake, file_name, day, *survey_ids):
    version_fields = {
        "datalog": f"2024-01-0{day}",
        "rating": {"lastUpdate": f"2024-01-0{day}"},
    }
    lines = [
        json.dumps(
            {"id": survey_id, "amount": day, "revisions": [{"callOperator": file_name}]}
            | version_fields
        )
        for survey_id in survey_ids
    ]
    Path(lake.landing).mkdir(parents=True, exist_ok=True)
    Path(lake.landing, file_name).write_text("\n".join(lines))


def statuses_by_key(audit_df, *keys):
    return {
        tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]: row["status"]
        for row in records(audit_df)
    }


def test_day_with_missing_lines_is_refetched_once(lake):
    api = recording(
        lake.spark,
        {(feed, day): [ONE, ONE, EMPTY] for feed in (1, 2) for day in (1, 2, 3)},
    )
    ingest(
        lake,
        api,
        start(lake, {1: "2024-01-01", 2: "2024-01-01"}, "2024-01-03 06:00:00.123456"),
    )
    for path in Path(lake.landing).glob("part-*"):
        # Truncate the lines for one feed and day, and delete the .crc file to avoid a checksum error.
        path.write_text(
            path.read_text().replace('"_feed_id":2,"_feed_day":"2024-01-02"}', "")
        )
        path.with_name(f".{path.name}.crc").unlink()

    audit_df = reconcile.audit_landing(lake)
    assert statuses_by_key(audit_df.where("status != 'intact'"), "feed_id", "day") == {
        (2, date(2024, 1, 2)): "short"
    }
    assert audit_df.count() == 6 and reconcile.rewind(lake, audit_df).count() == 1
    assert read_stored_cursors(lake) == {1: "2024-01-03", 2: "2024-01-02"}

    ingest(
        lake,
        api,
        build_runs(lake.cursors.read(), F.lit(parse_utc("2024-01-03 07:00:00"))),
    )
    assert reconcile.rewind(lake, reconcile.audit_landing(lake)).isEmpty()


def test_repair_raw_rewrites_only_partitions_recoverable_from_landing(lake):
    for day in (1, 2, 3, 4, 6):
        write_landing_file(lake, f"day-{day}", day, 1, 2)
    normalize(lake)
    retract(lake, date(2024, 1, 6), date(2024, 1, 6))
    write_landing_file(lake, "day-2", 2, 1, 1)
    write_landing_file(lake, "day-3", 3, 1)
    write_landing_file(lake, "day-4", 4)
    write_landing_file(lake, "day-5", 5, 3)
    unchanged_dates = [date(2024, 1, day) for day in (1, 3, 4)]
    files_before = get_input_files(*lake.raw.read_all(unchanged_dates).values())

    def list_statuses_by_date(audit_df):
        return [
            status
            for _, status in sorted(statuses_by_key(audit_df, "batch_date").items())
        ]

    expected_tables = reconcile.build_expected_raw_tables(lake)
    assert list_statuses_by_date(reconcile.repair_raw(lake, expected_tables)) == [
        "intact",
        "differs",
        "surplus",
        "history",
        "missing",
    ]
    assert get_input_files(*lake.raw.read_all(unchanged_dates).values()) == files_before
    repaired_head = lake.raw.head()
    assert list_statuses_by_date(reconcile.repair_raw(lake, expected_tables)) == [
        "intact",
        "intact",
        "surplus",
        "history",
        "intact",
    ]
    assert lake.raw.head() == repaired_head


def test_repair_current_rebuilds_only_mismatched_surveys(lake):
    write_landing_file(lake, "first", 1, 1, 2, 3, 4, 5, None)
    normalize(lake)
    curate(lake)
    expected = {name: records(df) for name, df in lake.current.read_all().items()}
    surveys_df, revisions_df = lake.current.read_all().values()
    # Shifting a value into the adjacent column does not change a naive row hash.
    shifted_df = surveys_df.where("id = 2").withColumns(
        {"externalId": F.col("amount"), "amount": F.lit(None).cast("long")}
    )
    added_df = shifted_df.unionByName(
        surveys_df.where("id = 1").withColumn("id", F.lit(9).cast("long"))
    )
    corrupting_changes = {
        "surveys": TableChange(
            added_df, surveys_df.where("id IN (2, 3) OR id IS NULL")
        ),
        "revisions": TableChange(revisions_df.where("satisfaction_survey_id = 4")),
    }
    lake.current.apply(corrupting_changes)
    files_before = get_input_files(*lake.current.read_all().values())

    statuses = statuses_by_key(reconcile.repair_current(lake), "id")
    assert statuses == {
        2: "differs",
        3: "missing",
        None: "missing",
        4: "log_differs",
        9: "surplus",
    }
    assert files_before < get_input_files(*lake.current.read_all().values())
    for name, df in lake.current.read_all().items():
        assert_same_rows(df, expected[name])


@pytest.fixture
def command(lake):
    return lambda *extra_args: cli.main(
        ["reconcile", "--root", lake.root, "--environment", "stg", *extra_args]
    )


def test_reconcile_command_is_read_only_without_repair_flag(lake, command, capsys):
    write_landing_file(lake, "first", 1, 1)
    normalize(lake)
    curate(lake)
    write_landing_file(lake, "second", 2, 1, 2)
    assert command() == cli.ZONES_DIFFER
    assert "raw: 1 missing" in capsys.readouterr().out and lake.raw.head().number == 0
    assert command("--repair") == command() == 0
    assert [row["amount"] for row in records(lake.surveys())] == [2, 2]
