"""Test batch retraction and reload, customer erasure and schema upgrades, including failure recovery."""

import json
import re
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from survey_lake import cli
from survey_lake.lake import Lake
from survey_lake.model import DOCUMENT_SCHEMA, REVISIONS_SCHEMA, SURVEYS_SCHEMA
from survey_lake.operators.flatten import (
    flatten_lines,
    flatten_revisions,
    flatten_surveys,
)
from survey_lake.operators.versions import get_current_revisions, get_current_surveys
from survey_lake.plans import erase, replay, upgrade
from survey_lake.plans.rebuild import curate, normalize
from survey_lake.plans.reload import reload
from survey_lake.plans.retract import retract
from survey_lake.plans.upkeep import vacuum
from survey_lake.sources import store
from survey_lake.sources.landing import append_lines
from survey_lake.sources.tables import ExportedTables
from tests.compare import (
    assert_same_rows,
    sorted_column_values,
    get_input_files,
    frame,
    records,
    parse_utc,
)

CUTOFF = parse_utc("2024-05-01")


def inject_commit_failure(monkeypatch, commit_number):
    """Make the nth commit fail once, counting from 1 across all stores."""
    original_create_marker = store.create_marker
    call_counter = iter(range(1, 100))

    def create_marker_or_fail(*args):
        if next(call_counter) == commit_number:
            raise OSError("stopped")
        original_create_marker(*args)

    monkeypatch.setattr(store, "create_marker", create_marker_or_fail)


def make_lines_df(spark, *lines):
    return frame(spark, [{"line": line} for line in lines], "line string")


@pytest.mark.parametrize("stop", [1, 2])
def test_retried_retraction_matches_rebuild_from_remaining_rows(
    spark, small, monkeypatch, stop
):
    lake = replay.create_lake_with_raw(ExportedTables(spark, small))
    curate(lake)
    inject_commit_failure(monkeypatch, stop)
    date_range = date(2024, 3, 1), date(2024, 4, 15)
    with pytest.raises(OSError, match="stopped"):
        retract(lake, *date_range)
    retract(lake, *date_range)

    raw_tables = lake.raw.read_all()
    current_tables = lake.current.read_all()
    is_outside_range = ~F.col("datalog").between(
        parse_utc("2024-03-01"), parse_utc("2024-04-15T23:59:59.999999")
    ) | F.isnull("datalog")
    assert_same_rows(
        raw_tables["surveys"],
        ExportedTables(spark, small).raw_surveys().where(is_outside_range),
    )
    assert_same_rows(
        current_tables["surveys"], get_current_surveys(raw_tables["surveys"])
    )
    assert_same_rows(
        current_tables["revisions"],
        get_current_revisions(raw_tables["revisions"], raw_tables["surveys"]),
    )

    heads_before = lake.raw.head(), lake.current.head()
    assert retract(lake, *date_range).isEmpty()
    assert (lake.raw.head(), lake.current.head()) == heads_before


@pytest.mark.parametrize("stop", [1, 2])
def test_retried_erasure_removes_pii_from_all_layers(
    spark, tmp_path, monkeypatch, stop
):
    # Synthetic data: customer 1 has expired; a landing document keeps customer 2 active.
    pre_cutoff_fields = {
        "timestamp": parse_utc("2024-04-30T23:59:59"),
        "rating_value": 3,
    }
    surveys = [
        {
            "id": 10,
            "customer_id": 1,
            "customer_name": "secret",
            "rating_comment": "secret",
            **pre_cutoff_fields,
        },
        {"id": 10, "rating_comment": "secret"},
        {"id": 10, "customer_id": 2, "rating_comment": "stays", **pre_cutoff_fields},
        {"customer_id": 1, "customer_phone": "secret"},
        {"rating_comment": "stays"},
    ]
    revisions = [
        {"satisfaction_survey_id": 10, "revisions_history_comment_old": "secret"},
        {"satisfaction_survey_id": 11, "revisions_history_comment_old": "stays"},
    ]
    revision_log = [
        None,
        {"callOperator": "A"},
        {"history": {"comment": {"new": "secret"}, "rating": {"new": "9"}}},
    ]
    documents = [
        {
            "delivery_id": 1,
            "id": 10,
            "rating": {"comment": "secret", "value": 9},
            "revisions": revision_log,
        },
        {
            "delivery_id": 2,
            "id": 11,
            "customer": {"id": 2, "name": "stays"},
            "timestamp": "2024-04-30T21:00:00-03:00",
        },
        {
            "delivery_id": 3,
            "id": 12,
            "customer": {"id": 1, "email": "secret"},
            "timestamp": "tomorrow",
        },
    ]
    archive = erase.archive(spark, str(tmp_path))
    rows_by_table = {
        "raw_surveys": surveys,
        "raw_revisions": revisions,
        "survey_docs": documents,
    }
    archive.replace(
        {
            name: frame(spark, rows, archive.tables[name].schema)
            for name, rows in rows_by_table.items()
        }
    )
    inject_commit_failure(monkeypatch, stop)
    with pytest.raises(OSError, match="stopped"):
        erase.erase(archive, CUTOFF)

    for _ in range(2):
        erase.erase(archive, CUTOFF)
        rows_on_disk = [
            row
            for path in tmp_path.glob("*/layer=*")
            for row in records(spark.read.parquet(str(path)))
        ]
        assert len(rows_on_disk) == 2 * 10
        assert (
            "secret" not in repr(rows_on_disk)
            and repr(rows_on_disk).count("stays") == 2 * 4
        )
        assert sorted_column_values(archive.read("raw_surveys"), "rating_value") == [
            None,
            None,
            None,
            3,
            3,
        ]
        [redacted_doc] = records(archive.read("survey_docs").where("delivery_id = 1"))
        assert redacted_doc["customer"] is None and redacted_doc["rating"]["value"] == 9
        assert redacted_doc["revisions"][:2] == [
            None,
            {"callOperator": "A", "dateTime": None, "history": None},
        ]
        assert redacted_doc["revisions"][2]["history"]["rating"]["new"] == "9"


def test_repair_commands_end_to_end(spark, lake, tmp_path):
    # Synthetic test data.
    documents = [
        {
            "id": 1,
            "datalog": "2024-01-02",
            "customer": {"id": 5, "name": "secret"},
            "note": "secret",
            "amount": 1.5,
        },
        {
            "id": 2,
            "datalog": "2024-06-02",
            "customer": {"id": 6, "name": "stays"},
            "timestamp": "2024-06-01",
        },
    ]
    append_lines(make_lines_df(spark, *map(json.dumps, documents)), lake.landing)
    lake.cursors.start(1, date(2024, 6, 2))
    normalize(lake)
    curate(lake)
    common_args = ["--root", lake.root, "--environment", lake.environment]
    erase_args = [
        "erase",
        *common_args,
        "--cutoff",
        "2024-05-01",
        "--output",
        str(tmp_path / "next"),
    ]

    assert cli.main(erase_args) == 0
    redacted_lake = Lake(spark, str(tmp_path / "next"), lake.environment)
    assert sorted_column_values(redacted_lake.surveys(), "customer_name") == [
        None,
        "stays",
    ]
    assert not any(
        b"secret" in path.read_bytes() for path in Path(redacted_lake.landing).iterdir()
    )
    assert sorted_column_values(redacted_lake.cursors.read(), "content") == [
        "2024-06-02"
    ]
    with pytest.raises(FileExistsError):
        cli.main(erase_args)

    assert cli.main(["upgrade", *common_args]) == 0
    assert sorted_column_values(upgrade.read_raw_tables(lake)["surveys"], "amount") == [
        None,
        Decimal("1.5"),
    ]
    publish_args = [
        "publish",
        *common_args,
        "--wide",
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--schema",
        "wide",
    ]
    assert cli.main(["curate", *common_args, "--wide"]) == cli.main(publish_args) == 0
    assert sorted_column_values(
        spark.table("wide_stg.satisfaction_survey"), "amount"
    ) == [None, Decimal("1.5")]
    assert cli.main(["retract", *common_args, "--first", "2024-06-02"]) == 0
    assert sorted_column_values(lake.wide.surveys(), "id") == [1]
    assert (
        sorted_column_values(upgrade.read_raw_tables(lake)["surveys"], "id")
        == sorted_column_values(lake.surveys(), "id")
        == [1]
    )

    assert (
        cli.main(["normalize", *common_args])
        == cli.main(["refresh", *common_args])
        == 0
    )
    assert (
        sorted_column_values(lake.raw.read("surveys"), "id")
        == sorted_column_values(lake.surveys(), "id")
        == [1]
    )
    for command in (
        ["reload", "--first", "2024-06-01", "--last", "2024-06-30"],
        ["normalize"],
    ):
        assert cli.main([*command, *common_args]) == 0
        assert sorted_column_values(lake.raw.read("surveys"), "id") == [1, 2]


def test_retraction_preserves_later_batches_and_can_be_lifted_per_date(lake):
    now = datetime.now(UTC)
    timestamps = [
        None,
        *[now - timedelta(days=days_ago) for days_ago in (4, 3, 2, 1, 0)],
        now + timedelta(hours=1),
    ]
    surveys_df = frame(
        lake.spark,
        [{"id": i, "datalog": ts} for i, ts in enumerate(timestamps)],
        SURVEYS_SCHEMA,
    )
    lake.retractions.add(timestamps[2].date(), now.date())
    lake.retractions.lift([timestamps[3].date()])
    filtered_tables = lake.retractions.applied_to(
        surveys_df, frame(lake.spark, [], REVISIONS_SCHEMA)
    )
    assert sorted_column_values(filtered_tables["surveys"], "id") == [0, 1, 3, 6]


def test_reload_retract_and_vacuum_modify_only_affected_partitions(
    spark, lake, monkeypatch
):
    def make_documents_df(*deliveries):
        rows = [
            {"id": survey_id, "datalog": f"2024-{day}", "revisions": [{}] * n_revisions}
            for survey_id, day, n_revisions in deliveries
        ]
        return frame(spark, rows, DOCUMENT_SCHEMA)

    def run_and_get_changed_dates(job, *args):
        files_before = get_input_files(*lake.raw.read_all().values())
        job(lake, *args)
        return {
            re.search("=2024-(.*?)/", path)[1]
            for path in files_before ^ get_input_files(*lake.raw.read_all().values())
        }

    stored_df = make_documents_df(
        (1, "01-01", 1),
        (2, "01-02", 1),
        (3, "01-03", 1),
        (4, "never", 1),
        (5, "03-01", 0),
    )
    lake.raw.replace(
        {
            "surveys": flatten_surveys(stored_df),
            "revisions": flatten_revisions(stored_df),
        }
    )
    landing_df = make_documents_df(
        (6, "01-01", 1),
        (5, "01-02", 0),
        (7, "01-02", 0),
        (8, "01-04", 2),
        (9, "never", 1),
    )
    date_range = date(2024, 1, 2), date(2024, 1, 31)
    inject_commit_failure(monkeypatch, 1)
    with pytest.raises(OSError, match="stopped"):
        reload(lake, landing_df, *date_range)
    assert sorted_column_values(lake.raw.read("surveys"), "id") == [1, 2, 3, 4, 5]
    for _ in range(2):
        assert run_and_get_changed_dates(reload, landing_df, *date_range) == {
            "01-02",
            "01-04",
        }
        assert sorted_column_values(lake.raw.read("surveys"), "id") == [
            1,
            3,
            4,
            5,
            5,
            7,
            8,
        ]
        assert sorted_column_values(
            lake.raw.read("revisions"), "satisfaction_survey_id"
        ) == [1, 3, 4, 8, 8]

    assert run_and_get_changed_dates(vacuum) == {"01-02"}
    assert run_and_get_changed_dates(vacuum) == set()
    curate(lake)
    assert run_and_get_changed_dates(retract, date(2024, 1, 3), date(2024, 2, 1)) == {
        "01-03",
        "01-04",
    }
    assert sorted_column_values(lake.raw.read("surveys"), "id") == [1, 4, 5, 7]


# For each field: a mapping of JSON literals to expected values, then a list of literals that parse to null.
NUMERIC_COERCION_CASES = {
    "amount": (
        {
            "1.005": "1.01",
            "-1.005": "-1.01",
            "1.00499999999999999999": "1.00",
            "1e2": "100",
            "-7": "-7",
            '"007"': "7",
        }
        | {
            "123456789012345678901234567890.125": "123456789012345678901234567890.13",
            "1e-999999999": "0",
        },
        ['"1.5"', '"-7"', '""', '" 1"', "true", "[1]", "1e36", "1e999999999"],
    ),
    "transactionId": (
        {"9" * 38: "9" * 38, "-" + "9" * 30: "-" + "9" * 30, f'"{"0" * 50}1"': "1"},
        ["9" * 39, "100.0", '"-1"'],
    ),
    "id": ({'"0042"': "42", "-42": "-42"}, ["9" * 19, "1e2", '"４２"', '"4\\n"']),
}


@pytest.mark.parametrize("field", NUMERIC_COERCION_CASES)
def test_widened_schema_parses_numbers_from_literal_text(spark, field):
    valid_cases, invalid_literals = NUMERIC_COERCION_CASES[field]
    expected = [*map(Decimal, valid_cases.values()), *[None] * len(invalid_literals)]
    indexed_literals = enumerate([*valid_cases, *invalid_literals])
    lines = [
        f'{{"type": "{i}", "{field}": {literal}, "revisions": [{{}}]}}'
        for i, literal in indexed_literals
    ]
    surveys_df, revisions_df = upgrade.parse_with_widened_schema(
        make_lines_df(spark, *lines)
    )
    assert {int(row["type"]): row[field] for row in records(surveys_df)} == dict(
        enumerate(expected)
    )
    assert sorted_column_values(
        revisions_df, "satisfaction_survey_id"
    ) == sorted_column_values(surveys_df, "id")


def test_upgrade_preserves_fixed_schema_values_and_is_idempotent(
    spark, awkward, monkeypatch
):
    tables = ExportedTables(spark, awkward)
    lake = replay.create_lake_with_raw(tables)
    append_lines(tables.landing_lines(), lake.landing)
    inject_commit_failure(monkeypatch, 1)
    with pytest.raises(OSError, match="stopped"):
        upgrade.upgrade(lake, disjoint=True)
    assert upgrade.read_raw_tables(lake)["surveys"].columns == SURVEYS_SCHEMA.names

    narrow_surveys_df, narrow_revisions_df = flatten_lines(tables.landing_lines())
    for _ in range(2):
        upgrade.upgrade(lake, disjoint=True)
        wide_tables = upgrade.read_raw_tables(lake)
        assert wide_tables["surveys"].columns == [
            *SURVEYS_SCHEMA.names,
            "channel",
            "rating_effort",
            "origin",
        ]
        assert (
            wide_tables["surveys"].count()
            == tables.raw_surveys().count() + narrow_surveys_df.count()
        )
        assert (
            wide_tables["revisions"].count()
            == tables.raw_revisions().count() + narrow_revisions_df.count()
        )

    wide_arrow, narrow_arrow = (
        df.toArrow()
        for df in (
            wide_tables["surveys"].where("origin = 'landing'"),
            narrow_surveys_df,
        )
    )
    for column in SURVEYS_SCHEMA.names:
        assert set(narrow_arrow[column].drop_null().to_pylist()) <= set(
            wide_arrow[column].to_pylist()
        )
