"""Test the release quality gate: batch validation, quarantine and the resulting warehouse tables."""

import json
from fractions import Fraction
from pathlib import Path

from survey_lake import cli
from survey_lake.plans.rebuild import normalize
from survey_lake.plans.release import audit_batches, open_quality_gate_store
from tests.compare import sorted_column_values, frame, records, parse_utc


def test_column_fails_only_when_null_rate_increase_exceeds_threshold(spark):
    def make_rows(day, n_rows, n_null):
        return [
            {"datalog": day and parse_utc(day), "a": None if i < n_null else 1, "b": 1}
            for i in range(n_rows)
        ]

    def get_failed_columns(baseline_rows):
        dfs = (
            frame(spark, rows, "datalog timestamp, a long, b long")
            for rows in (batch_rows, baseline_rows)
        )
        return {
            row["n_rows"]: row["failed_columns"]
            for row in records(audit_batches(*dfs, Fraction(1, 4)))
        }

    # In double precision, 7/12 - 1/3 is slightly greater than 1/4.
    batch_rows = (
        make_rows("2024-02-01", 12, 7)
        + make_rows("2024-02-02", 5, 3)
        + make_rows(None, 1, 1)
        + make_rows("2024-02-03", 4, 1)
    )
    assert get_failed_columns(make_rows("2024-01-01", 3, 1)) == {
        12: [],
        5: ["a"],
        1: ["datalog", "a"],
        4: [],
    }
    assert get_failed_columns([]) == {12: ["a"], 5: ["a"], 1: ["datalog", "a"], 4: []}


def test_quarantined_batch_is_not_published_until_released(
    spark, lake, tmp_path, capsys
):
    def write_landing_batch(day, *surveys):
        common_fields = {
            "datalog": day,
            "rating": {"lastUpdate": day},
            "revisions": [{"callOperator": day}],
        }
        lines = [
            json.dumps({"id": survey_id, "amount": amount} | common_fields)
            for survey_id, amount in surveys
        ]
        Path(lake.landing).mkdir(parents=True, exist_ok=True)
        Path(lake.landing, f"{day}.json").write_text("\n".join(lines))
        return lines

    def run_release(*extra_args):
        common_args = [
            "--root",
            lake.root,
            "--environment",
            "stg",
            "--warehouse",
            str(tmp_path),
            "--schema",
            "gated",
        ]
        exit_code = cli.main(["release", *common_args, *extra_args])
        return exit_code, {
            row["id"]: row["amount"]
            for row in records(spark.table("gated_stg.satisfaction_survey"))
        }

    write_landing_batch("2024-01-01", (1, 10), (2, 20))
    normalize(lake)
    write_landing_batch("2024-01-02", (2, 21), (3, 30))
    bad_batch_lines = write_landing_batch("2024-01-03", (1, 10.5), (4, 40))

    assert run_release() == (cli.SOME_BATCHES_HELD, {1: 10, 2: 21, 3: 30})
    assert "2 batches released, 1 held" in capsys.readouterr().out
    call_operators = sorted_column_values(
        spark.table("gated_stg.satisfaction_survey_revisions"), "revisions_callOperator"
    )
    assert call_operators == ["2024-01-01", "2024-01-02", "2024-01-02"]
    quarantined_rows = [
        tuple(row.values())[1:]
        for row in records(open_quality_gate_store(lake).read("held_lines"))
    ]
    assert sorted(quarantined_rows) == [
        ("2024-01-03.json", line, ["amount"]) for line in bad_batch_lines
    ]

    assert run_release("--allowed-rise", "1/2") == (0, {1: None, 2: 21, 3: 30, 4: 40})
    assert open_quality_gate_store(lake).read("held_lines").isEmpty()
