"""Tests for the normalize, curate, merge, publish and maintenance jobs, using a sample landing file and edge cases."""

import json
from contextlib import nullcontext
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from survey_lake.catalog import discover_queries
from survey_lake.lake import Lake
from survey_lake.model import RESPONSES_SCHEMA
from survey_lake.operators.flatten import flatten_lines
from survey_lake.operators.versions import (
    get_current_revisions,
    get_current_surveys,
    filter_revisions_by_surveys,
)
from survey_lake.plans import daily, exports, replay, upkeep
from survey_lake.plans.ingest import build_runs
from survey_lake.plans.merge import merge
from survey_lake.plans.publish import PUBLISHED_TABLES, publish
from survey_lake.plans.quarantine import quarantine
from survey_lake.plans.rebuild import curate, normalize
from survey_lake.quality.profile import describe_tables
from survey_lake.sources import store
from survey_lake.sources.api import RecordedApi
from survey_lake.sources.landing import (
    append_lines,
    read_with_inferred_schema,
    read_lines,
)
from survey_lake.sources.tables import ExportedTables
from survey_lake.sources.warehouse import CatalogWarehouse, JdbcWarehouse
from tests.compare import (
    assert_same_rows,
    sorted_column_values,
    frame,
    records,
    parse_utc,
)


def line(
    survey_id,
    fetched_day,
    updated_at,
    rating_value=None,
    operators=None,
    **extra_fields,
) -> str:
    rating = {
        "value": rating_value,
        "lastUpdate": updated_at,
        "motives": extra_fields.pop("motives", None),
    }
    revisions = operators and [{"callOperator": operator} for operator in operators]
    datalog = f"2024-01-0{fetched_day}T06:00:00.000Z"
    return json.dumps(
        {
            "id": survey_id,
            "datalog": datalog,
            "rating": rating,
            "revisions": revisions,
            **extra_fields,
        }
    )


# Synthetic test data, including the tax ID. The last line is intentionally truncated.
LANDED_LINES = [
    line(1, 2, "2024-01-01 10:00:00", 4, "A"),
    line(
        1,
        4,
        "2024-01-03 09:00:00",
        9,
        "ABB",
        motives={"negative": [], "positive": [{"description": "price"}, {}]},
    ),
    line(1, 5, "2024-01-01 10:00:00", 4, "Z"),
    line(2, 2, "2024-01-01 11:00:00", 7, "C"),
    line(2, 3, "2024-01-01 11:00:00", 8, "C"),
    line(2, 3, "2024-01-01 11:00:00", 8, "C"),
    line(3, 2, None, None, "D"),
    line(4, 9, "0000-00-00 00:00:00", 1, []),
    line(
        4,
        2,
        "2024-01-01T09:00:00-03:00",
        10,
        amount=12.5,
        customer={"cpf": "00000000000", "name": "kept"},
        other=1,
    ),
    line(None, 2, "2024-01-01 08:00:00", 5),
    line(None, 2, "2024-01-01 09:00:00", 6),
    "  ",
    '{"id":5,',
]


@pytest.fixture
def curated(lake):
    Path(lake.landing).mkdir(parents=True)
    Path(lake.landing, "batch.json").write_text("\n".join(LANDED_LINES))
    normalize(lake)
    curate(lake)
    return lake


def test_curate_keeps_latest_survey_version_and_its_revisions(curated):
    assert [df.count() for df in curated.raw.read_all().values()] == [12, 9]
    surveys = {row["id"]: row for row in records(curated.current.read("surveys"))}
    assert {survey_id: row["rating_value"] for survey_id, row in surveys.items()} == {
        1: 9,
        2: 8,
        3: None,
        4: 10,
        None: 6,
    }
    assert surveys[1]["rating_motives_negative_description"] == "[]"
    assert surveys[1]["rating_motives_positive_description"] == "[price, null]"
    assert [
        surveys[4][name] for name in ("amount", "customer_cpf", "customer_name")
    ] == [None, None, "kept"]
    assert surveys[4]["rating_lastUpdate"] == parse_utc("2024-01-01 12:00:00")
    assert sorted_column_values(curated.revisions(), "revisions_callOperator") == [
        "A",
        "B",
        "C",
    ]
    assert sorted_column_values(curated.surveys(), "id") == [1, 2, 3, 4]

    curate(curated, null_safe=True)
    assert sorted_column_values(curated.revisions(), "revisions_callOperator") == [
        "A",
        "B",
        "C",
        "D",
    ]


def test_normalize_and_curate_are_idempotent(curated):
    before = [
        records(df)
        for zone in (curated.raw, curated.current)
        for df in zone.read_all().values()
    ]
    normalize(curated)
    curate(curated)
    after = [
        df for zone in (curated.raw, curated.current) for df in zone.read_all().values()
    ]
    for df, expected in zip(after, before, strict=True):
        assert_same_rows(df, expected)


def test_schema_inference_finds_fields_missing_from_fixed_schema(curated):
    assert sorted_column_values(
        read_with_inferred_schema(curated.spark, curated.landing).where("id = 4"),
        "other",
    ) == [None, 1]


def test_jobs_handle_extreme_values(lake):
    # Synthetic data: boundary timestamps, and nesting far beyond any parser's depth limit.
    lines = [
        line(1, 2, "0001-01-01"),
        line(2, 2, "9999-12-31 23:59:59.999999"),
        line(3, 2, "1582-10-10", 10**400),
    ]
    lines += ['{"id": 4, "deep": ' + "[" * 5000 + "]" * 5000 + "}"]
    append_lines(
        frame(lake.spark, [{"line": text} for text in lines], "line string"),
        lake.landing,
    )
    normalize(lake)
    curate(lake)
    expected_timestamps = [
        parse_utc("0001-01-01"),
        parse_utc("1582-10-10"),
        parse_utc("9999-12-31 23:59:59.999999"),
    ]
    assert (
        sorted_column_values(lake.surveys().where("id < 4"), "rating_lastUpdate")
        == expected_timestamps
    )
    assert lake.raw.read("surveys").count() == 4


def test_rejects_unknown_environment(spark, tmp_path):
    with pytest.raises(ValueError, match="environment"):
        Lake(spark, str(tmp_path), "production")


def test_incremental_merge_matches_full_curation(lake, awkward, monkeypatch):
    tables = ExportedTables(lake.spark, awkward)
    surveys = tables.raw_surveys()
    revisions = tables.raw_revisions()
    *batches, last_batch = [
        (batch, filter_revisions_by_surveys(revisions, batch))
        for batch in surveys.randomSplit([1.0] * 3, seed=5)
    ]
    for batch in batches:
        merge(lake.current, *batch)

    before = {name: records(df) for name, df in lake.current.read_all().items()}
    with monkeypatch.context() as patch:
        patch.setattr(store, "create_marker", Mock(side_effect=OSError("stopped")))
        with pytest.raises(OSError):
            merge(lake.current, *last_batch)
    for name, df in lake.current.read_all().items():
        assert_same_rows(df, before[name])

    assert merge(lake.current, *last_batch).count() > 0
    assert merge(lake.current, surveys, revisions).count() == 0
    assert_same_rows(lake.current.read("surveys"), get_current_surveys(surveys))
    assert_same_rows(lake.revisions(), get_current_revisions(revisions, surveys))


def test_publish_overwrites_only_target_environment(curated, tmp_path):
    spark = curated.spark
    warehouse = CatalogWarehouse(str(tmp_path / "warehouse"), "replacing")
    for environment in ("prd", "stg"):
        warehouse.replace(
            environment, "satisfaction_survey", curated.raw.read("surveys")
        )
    for _ in range(2):
        publish(curated, warehouse)
    for target_table, source_table in PUBLISHED_TABLES.items():
        assert_same_rows(
            spark.sql(f"SELECT * FROM replacing_stg.{target_table}"),
            curated.current.read(source_table),
        )
    assert spark.table("replacing_prd.satisfaction_survey").count() == 12


def test_publish_continues_after_failed_table_load(curated):
    loaded_tables = []

    def fake_replace(environment, table, rows):
        if table == "satisfaction_survey":
            raise OSError("refused")
        loaded_tables.append(table)

    with pytest.raises(OSError):
        publish(curated, Mock(replace=fake_replace))
    assert loaded_tables == ["satisfaction_survey_revisions"]


def test_partial_load_failure_preserves_existing_table(spark, tmp_path):
    warehouse = CatalogWarehouse(str(tmp_path / "with space"), "switching")
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "IF(id < 7, id, raise_error('lost')) AS id"
    )
    for row_count in (1, 2, 3):
        warehouse.replace("stg", "t", spark.range(row_count))
        with pytest.raises(Exception, match="lost"):
            warehouse.replace("stg", "t", failing_df)
        assert sorted_column_values(
            spark.sql("SELECT * FROM switching_stg.t"), "id"
        ) == list(range(row_count))

    snapshot_df = spark.newSession().table("switching_stg.t")
    warehouse.replace("stg", "t", spark.range(1).toDF("renamed"))
    assert sorted_column_values(snapshot_df, "id") == [0, 1, 2]
    assert sorted_column_values(spark.table("switching_stg.t"), "renamed") == [0]


@pytest.mark.parametrize(
    ("outcomes", "ending"), [([0, 0], "commit"), ([0, OSError("refused")], "rollback")]
)
def test_jdbc_replaces_table_from_staging_in_one_transaction(outcomes, ending):
    # Dummy password for testing.
    warehouse = JdbcWarehouse(
        "jdbc:example://db.invalid", options={"password": "made-up"}
    )
    mock_df = Mock(columns=["id", "type"])
    connection = (
        mock_df.sparkSession._jvm.java.sql.DriverManager.getConnection.return_value
    )
    connection.getMetaData().getIdentifierQuoteString.return_value = '"'
    execute_update = connection.createStatement().executeUpdate
    execute_update.side_effect = outcomes
    with pytest.raises(OSError) if ending == "rollback" else nullcontext():
        warehouse.replace("prd", "t", mock_df)
    assert mock_df.write.jdbc.call_args.args[1:3] == (
        "surveys_prd.t_staging",
        "overwrite",
    )
    assert [call.args[0] for call in execute_update.call_args_list] == [
        "DELETE FROM surveys_prd.t",
        'INSERT INTO surveys_prd.t ("id", "type") SELECT "id", "type" FROM surveys_prd.t_staging',
    ]
    assert [name for name, *_ in connection.method_calls][-4:] == [
        "setAutoCommit",
        "createStatement",
        ending,
        "close",
    ]
    assert "made-up" not in repr(warehouse)


def test_profile_reports_zero_counts_for_empty_tables(spark):
    profile_df = describe_tables(
        {
            "t": frame(spark, [], "a string, b bigint"),
            "u": frame(spark, [{}, {"c": ""}], "c string"),
        }
    )
    assert sorted(tuple(row.values()) for row in records(profile_df)) == [
        ("t", "a", 1, 0, 0, 0),
        ("t", "b", 2, 0, 0, 0),
        ("u", "c", 1, 2, 1, 1),
    ]


def test_stage_failure_skips_downstream_stages(curated, monkeypatch):
    curated.cursors.start(1, parse_utc("2024-01-01").date())
    runs = build_runs(curated.cursors.read(), F.lit(parse_utc("2024-01-01 06:00:00")))
    warehouse = Mock()
    monkeypatch.setattr(daily, "curate", Mock(side_effect=OSError("stopped")))
    with pytest.raises(OSError):
        daily.run_daily(
            curated,
            RecordedApi(frame(curated.spark, [], RESPONSES_SCHEMA)),
            runs,
            warehouse,
        )
    warehouse.replace.assert_not_called()


def test_vacuum_preserves_current_tables_and_is_idempotent(spark, awkward):
    tables = ExportedTables(spark, awkward)
    lake = replay.create_lake_with_raw(tables)
    assert upkeep.vacuum(lake).where("n_after < n_before").count() > 0
    assert upkeep.vacuum(lake).where("n_after != n_before").count() == 0
    curate(lake, null_safe=True)
    assert_same_rows(
        lake.current.read("surveys"), get_current_surveys(tables.raw_surveys())
    )
    assert_same_rows(
        lake.revisions(),
        get_current_revisions(
            tables.raw_revisions(), tables.raw_surveys(), null_safe=True
        ),
    )


@pytest.mark.parametrize("one_file_per_day", [True, False])
def test_compaction_preserves_all_rows(spark, awkward, tmp_path, one_file_per_day):
    raw_surveys = ExportedTables(spark, awkward).raw_surveys()
    output_dir = tmp_path / "compacted"
    upkeep.compact(raw_surveys.repartition(7), str(output_dir), one_file_per_day)
    with pytest.raises(AnalysisException, match="already exists"):
        upkeep.compact(raw_surveys.limit(0), str(output_dir), one_file_per_day)
    assert_same_rows(
        spark.read.parquet(str(output_dir)).drop("batch_date"), raw_surveys
    )
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in output_dir.glob("batch_date=*")
    } == {1}


def test_quarantine_routes_every_line_to_clean_or_rejected(spark, awkward, tmp_path):
    lines = ExportedTables(spark, awkward).landing_lines()
    clean_path = str(tmp_path / "clean")
    rejected_path = str(tmp_path / "rejected")
    quarantine(lines, clean_path, rejected_path)
    rejected_df = spark.read.parquet(rejected_path)
    assert_same_rows(
        read_lines(spark, clean_path).select("line").union(rejected_df.select("line")),
        lines.select("line"),
    )
    expected_reasons = {
        "blank",
        "broken",
        "no_id",
        "no_datalog",
        "no_update_time",
        "bad_rating",
    }
    assert set(sorted_column_values(rejected_df, "verdict")) == expected_reasons


def test_masking_secret_does_not_leak_into_output_or_query_plan(spark, awkward):
    # Dummy secret for testing.
    masked_df = exports.mask_pii(
        ExportedTables(spark, awkward).surveys(), "made-up-secret"
    )
    assert (
        "made-up-secret"
        not in str(masked_df.collect()) + masked_df._jdf.queryExecution().toString()
    )


def test_named_queries_return_same_rows_for_lake_and_export(spark, awkward):
    tables = ExportedTables(spark, awkward)
    lake = replay.create_lake_with_raw(tables)
    curate(lake)
    append_lines(tables.landing_lines(), lake.landing)
    lake.cursors.save(tables.feed_cursors())
    queries = discover_queries()
    for name in (
        "score_by_store_month",
        "operator_activity",
        "revision_reconciliation",
        "cursor_csv_scan",
    ):
        assert_same_rows(
            queries[name](spark, lake.path("")), queries[name](spark, awkward)
        )
    assert_same_rows(
        queries["flatten_surveys"](spark, lake.path("")),
        flatten_lines(tables.landing_lines())[0],
    )
    assert (
        "Window"
        not in queries["score_cube"](spark, lake.path(""))
        ._jdf.queryExecution()
        .toString()
    )


def test_incremental_daily_runs_match_full_rebuild(spark, awkward):
    tables = ExportedTables(spark, awkward)
    lake, api, runs = replay.create_lake_with_cursors(tables)
    warehouse = replay.create_scratch_warehouse(lake)
    append_lines(tables.landing_lines(), lake.landing)
    for _ in range(2):
        daily.run_daily(lake, api, runs, warehouse, incremental=True)
    assert lake.current.head().number == 1

    incremental_tables = lake.raw.read_all()
    normalize(lake)
    curate(lake)
    for target_table, source_table in PUBLISHED_TABLES.items():
        assert_same_rows(incremental_tables[source_table], lake.raw.read(source_table))
        assert_same_rows(
            warehouse.read(spark, lake.environment, target_table),
            lake.current.read(source_table),
        )
