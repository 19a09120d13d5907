"""Queries that replay each batch job in a scratch lake, using the input tables in a directory.

Results are read back from the job's output.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from survey_lake.functions.times import parse_time, shift_timestamp, utc_date
from survey_lake.lake import Lake
from survey_lake.model import DATALOG_COLUMNS, LONG, TEXT, VERSION_KEY, struct
from survey_lake.operators.fetch_windows import parse_cursor_date
from survey_lake.operators.flatten import (
    flatten_revisions,
    flatten_surveys,
    parse_lines,
)
from survey_lake.operators.joins import join_on
from survey_lake.operators.versions import count_rows_per_version
from survey_lake.plans import erase, exports, reconcile, replay, upgrade, upkeep
from survey_lake.plans.daily import run_daily
from survey_lake.plans.ingest import catch_up, ingest, ingest_to_landing, build_runs
from survey_lake.plans.merge import merge
from survey_lake.plans.publish import PUBLISHED_TABLES, publish
from survey_lake.plans.quarantine import quarantine
from survey_lake.plans.rebuild import curate, normalize
from survey_lake.plans.release import MAX_NULL_RATE_INCREASE, release
from survey_lake.plans.reload import reload
from survey_lake.plans.retract import retract
from survey_lake.session import new_scratch_path
from survey_lake.sources.landing import FEED_FIELD, append_lines, read_lines
from survey_lake.sources.tables import open_tables

# Two overlapping ranges of batch dates.
RELOAD_DATE_RANGES = (
    (date(2024, 7, 1), date(2024, 8, 10)),
    (date(2024, 8, 1), date(2024, 9, 1)),
)


def _read_landed_records(lake: Lake) -> DataFrame:
    """Read the feed id, survey id and batch timestamp of every record in the landing zone."""
    schema = struct(**{FEED_FIELD: LONG}, id=LONG, datalog=TEXT)
    records = parse_lines(read_lines(lake.spark, lake.landing), schema)
    return records.select(
        F.col(FEED_FIELD).alias("feed_id"), "id", parse_time("datalog").alias("datalog")
    )


def job_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one daily ingest and return each feed's window, landed record counts and resulting cursor."""
    lake, api, runs = replay.create_lake_with_cursors(open_tables(spark, data_dir))
    report = ingest(lake, api, runs)
    survey_counts = (
        _read_landed_records(lake)
        .groupBy("feed_id")
        .agg(F.count_distinct("id").alias("n_ids"))
    )
    return (
        report.join(survey_counts, "feed_id", "left")
        .join(lake.cursors.read(), "feed_id", "left")
        .select(
            "feed_id",
            "date_from",
            "date_to",
            "ok",
            "n_landed",
            F.zeroifnull("n_ids").alias("n_ids"),
            F.col("content").alias("content_after"),
        )
    )


def job_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landing zone after a run stops before saving its cursors and is retried a minute later."""
    tables = open_tables(spark, data_dir)
    lake, api, runs = replay.create_lake_with_cursors(tables)
    ingest_to_landing(lake, api, runs)
    ingest(
        lake,
        api,
        build_runs(
            tables.feed_cursors(), shift_timestamp("run_at", timedelta(minutes=1))
        ),
    )
    delivery_stats = (
        _read_landed_records(lake)
        .groupBy("feed_id", "id")
        .agg(
            F.count("*").alias("n_deliveries"),
            F.count_distinct("datalog").alias("n_batches"),
            F.max("datalog").alias("last_datalog"),
        )
    )
    return delivery_stats.join(
        lake.cursors.read().select(
            "feed_id", parse_cursor_date().alias("stored_cursor")
        ),
        "feed_id",
    )


def job_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each feed from its cursor to today or its first failure, and return one row per feed and run."""
    lake, api, runs = replay.create_lake_with_cursors(open_tables(spark, data_dir))
    return catch_up(lake, api, runs).select(
        "feed_id", "run_no", "date_from", "date_to", "ok", "n_landed"
    )


def _normalize_and_read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    lake = replay.create_lake_with_landing(open_tables(spark, data_dir))
    normalize(lake)
    return lake.raw.read(table)


def job_normalize_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the landed lines and return the raw survey table."""
    return _normalize_and_read(spark, data_dir, "surveys")


def job_normalize_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the landed lines and return the raw revision table."""
    return _normalize_and_read(spark, data_dir, "revisions")


def job_curate_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw tables and return the current survey table."""
    return replay.create_lake_with_current(open_tables(spark, data_dir)).current.read(
        "surveys"
    )


def job_curate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the raw tables and return the current revision table."""
    return replay.create_lake_with_current(open_tables(spark, data_dir)).current.read(
        "revisions"
    )


def _run_merge(spark: SparkSession, data_dir: str) -> tuple[Lake, DataFrame]:
    tables = open_tables(spark, data_dir)
    lake = replay.create_lake_with_current(tables)
    documents = tables.survey_docs()
    return lake, merge(
        lake.current, flatten_surveys(documents), flatten_revisions(documents)
    )


def job_merge_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed documents and return the current surveys, each with its merge action."""
    lake, actions = _run_merge(spark, data_dir)
    return join_on(lake.current.read("surveys"), actions, ["id"], "left").fillna(
        {"action": "unchanged"}
    )


def job_merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed documents and return the current revisions."""
    lake, _ = _run_merge(spark, data_dir)
    return lake.current.read("revisions")


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial publish and return the warehouse survey table."""
    lake = replay.create_lake_with_current(open_tables(spark, data_dir))
    warehouse = replay.create_scratch_warehouse(lake)
    publish(lake, warehouse)
    return warehouse.read(spark, lake.environment, "satisfaction_survey")


def job_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily pipeline and return the published surveys with their published revision counts."""
    tables = open_tables(spark, data_dir)
    lake, api, runs = replay.create_lake_with_cursors(tables)
    append_lines(tables.landing_lines(), lake.landing)
    warehouse = replay.create_scratch_warehouse(lake)
    run_daily(lake, api, runs, warehouse)
    revision_counts = (
        warehouse.read(spark, lake.environment, "satisfaction_survey_revisions")
        .groupBy(F.col("satisfaction_survey_id").alias("id"))
        .agg(F.count("*").alias("n_revisions"))
    )
    surveys = warehouse.read(spark, lake.environment, "satisfaction_survey")
    return surveys.join(revision_counts, "id", "left").fillna({"n_revisions": 0})


def job_erase_customers(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Erase customers inactive since the cutoff, and count the remaining PII values per table and survey."""
    tables = open_tables(spark, data_dir)
    store = erase.archive(spark, new_scratch_path(spark, "archive"))
    raw_tables = {
        "raw_surveys": tables.raw_surveys(),
        "raw_revisions": tables.raw_revisions(),
    }
    store.replace({**raw_tables, "survey_docs": tables.survey_docs()})
    erase.erase(store, cutoff)
    return erase.count_pii_values(store.read_all())


def job_retract_batches(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 3, 15),
    end_date: date = date(2024, 3, 17),
) -> DataFrame:
    """Roll back the batches in a date range and return each survey's resulting action and revision count."""
    lake = replay.create_lake_with_raw(open_tables(spark, data_dir))
    curate(lake)
    affected_ids = retract(lake, start_date, end_date)
    current_tables = lake.current.read_all()
    surveys = current_tables["surveys"].select(
        "id", "rating_lastUpdate", "datalog", "rating_value"
    )
    remaining = join_on(
        surveys, affected_ids.withColumn("action", F.lit("reverted")), ["id"], "left"
    )
    removed = join_on(affected_ids, surveys, ["id"], "left_anti").withColumn(
        "action", F.lit("removed")
    )
    revision_counts = (
        current_tables["revisions"]
        .groupBy("satisfaction_survey_id")
        .count()
        .toDF("id", "n_revisions")
    )
    return (
        remaining.unionByName(removed, allowMissingColumns=True)
        .join(revision_counts, "id", "left")
        .fillna({"action": "kept", "n_revisions": 0})
        .select(
            "id",
            "action",
            "rating_lastUpdate",
            "datalog",
            "rating_value",
            "n_revisions",
        )
    )


def job_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw surveys after evolving the table schema and backfilling from the landed lines."""
    tables = open_tables(spark, data_dir)
    lake = replay.create_lake_with_raw(tables)
    append_lines(tables.landing_lines(), lake.landing)
    upgrade.upgrade(lake, disjoint=True)
    return upgrade.read_raw_tables(lake)["surveys"].select(
        "origin",
        "id",
        "datalog",
        "amount",
        "transactionId",
        "customer_cpf",
        "rating_value",
        "channel",
        "rating_effort",
    )


def job_reload_dates(
    spark: SparkSession,
    data_dir: str,
    date_ranges: Sequence[tuple[date, date]] = RELOAD_DATE_RANGES,
) -> DataFrame:
    """Reload date ranges from the landed documents and return the row counts per version in both raw tables."""
    tables = open_tables(spark, data_dir)
    lake = replay.create_lake_with_raw(tables)
    for start_date, end_date in date_ranges:
        reload(lake, tables.survey_docs(), start_date, end_date)
    version_counts = count_rows_per_version(**lake.raw.read_all())
    return version_counts.select(
        *VERSION_KEY,
        utc_date("datalog").alias("batch_date"),
        "n_surveys",
        "n_revisions",
    )


def job_gated_release(
    spark: SparkSession,
    data_dir: str,
    max_null_rate_increase: Fraction = MAX_NULL_RATE_INCREASE,
) -> DataFrame:
    """Return whether each landed batch passed the quality gate, with its resulting warehouse row counts."""
    tables = open_tables(spark, data_dir)
    lake = replay.create_lake_with_current(tables)
    warehouse = replay.create_scratch_warehouse(lake)
    publish(lake, warehouse)
    append_lines(tables.landing_lines(), lake.landing)
    raw_tables = {"surveys": tables.raw_surveys(), "revisions": tables.raw_revisions()}
    is_released = F.size("failed_columns") == 0
    batches = release(lake, warehouse, max_null_rate_increase, raw_tables).select(
        "datalog",
        "n_rows",
        is_released.alias("released"),
        F.when(~is_released, F.array_join("failed_columns", ",")).alias(
            "failed_columns"
        ),
    )
    for warehouse_table, name in PUBLISHED_TABLES.items():
        counts = (
            warehouse.read(spark, lake.environment, warehouse_table)
            .groupBy(DATALOG_COLUMNS[name])
            .count()
        )
        batches = join_on(
            batches, counts.toDF("datalog", f"n_{name}"), ["datalog"], "left"
        ).fillna({f"n_{name}": 0})
    return batches


def job_reconcile_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a daily ingest and compare the expected and actual landed line counts per feed and day."""
    lake, api, runs = replay.create_lake_with_cursors(open_tables(spark, data_dir))
    ingest(lake, api, runs)
    return reconcile.audit_landing(lake)


def job_reconcile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw tables with the landed documents, and return each date's audit and post-repair survey count."""
    tables = open_tables(spark, data_dir)
    lake = replay.create_lake_with_raw(tables)
    documents = tables.survey_docs()
    expected_tables = {
        "surveys": flatten_surveys(documents),
        "revisions": flatten_revisions(documents),
    }
    audit = reconcile.repair_raw(lake, expected_tables)
    counts_after = (
        lake.raw.read("surveys")
        .groupBy(utc_date("datalog"))
        .count()
        .toDF("batch_date", "n_after")
    )
    return join_on(audit, counts_after, ["batch_date"], "left").fillna({"n_after": 0})


def job_reconcile_current(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 1, 1),
    end_date: date = date(2024, 12, 31),
) -> DataFrame:
    """Return the current surveys left out of sync by a raw reload, with their post-repair version and revision count."""
    tables = open_tables(spark, data_dir)
    lake = replay.create_lake_with_raw(tables)
    curate(lake)
    reload(lake, tables.survey_docs(), start_date, end_date)
    audit = reconcile.repair_current(lake)
    current_tables = lake.current.read_all()
    revision_counts = (
        current_tables["revisions"]
        .groupBy("satisfaction_survey_id")
        .count()
        .toDF("id", "n_revisions")
    )
    versions = join_on(
        audit, current_tables["surveys"].select(*VERSION_KEY), ["id"], "left"
    )
    return versions.join(revision_counts, "id", "left").fillna({"n_revisions": 0})


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw survey table to one file per batch date and describe the resulting partitions."""
    output_path = new_scratch_path(spark, "compacted")
    upkeep.compact(
        open_tables(spark, data_dir).raw_surveys(), output_path, one_file_per_day=True
    )
    return upkeep.describe_compacted(spark, output_path)


def raw_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw row counts per batch date, before and after deleting superseded records older than 30 days."""
    return upkeep.vacuum(replay.create_lake_with_raw(open_tables(spark, data_dir)))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landed lines into clean and quarantine directories, and return each line's validation result."""
    output_path = new_scratch_path(spark, "screened")
    return quarantine(
        open_tables(spark, data_dir).landing_lines(),
        f"{output_path}/clean",
        f"{output_path}/quarantine",
    )


def masked_export(
    spark: SparkSession, data_dir: str, secret: str = "demo"
) -> DataFrame:
    """Export masked surveys for analysts. The default secret is public; pass a real one for data that leaves the team."""
    return exports.export_masked(
        open_tables(spark, data_dir).surveys(),
        secret,
        new_scratch_path(spark, "masked"),
    )


def survey_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each survey with its nested revision log for case handling."""
    tables = open_tables(spark, data_dir)
    return exports.export_survey_logs(
        tables.surveys(), tables.revisions(), new_scratch_path(spark, "logs")
    )
