"""Test the physical plans of the most data-intensive queries."""

import re

import pytest
from pyspark.sql import functions as F

from survey_lake.lake import Lake
from survey_lake.operators import queries as operators
from survey_lake.operators.flatten import flatten_lines
from survey_lake.operators.joins import with_group_aggregates
from survey_lake.operators.paging import compute_day_outcomes, summarize_pages
from survey_lake.plans.merge import compare_with_stored, merge
from survey_lake.quality import queries as quality
from survey_lake.reports import queries as reports
from survey_lake.session import configure_session
from survey_lake.sources import queries as sources
from survey_lake.sources.store import TableStore
from survey_lake.sources.tables import ExportedTables
from tests.compare import get_physical_plan


def iter_plan_with_ancestors(plan: str):
    """Yield each plan line with the lines of its ancestor nodes, joined root first."""
    ancestors = {}
    for line in filter(None, plan.splitlines()):
        depth = len(re.match(r"[ :+-]*", line)[0])
        ancestors = {level: node for level, node in ancestors.items() if level < depth}
        yield line, "\n".join(ancestors.values())
        ancestors[depth] = line


def test_latest_per_key_deduplicates_before_its_only_shuffle(spark, small):
    plan = get_physical_plan(operators.latest_per_key(spark, small))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_flatten_lines_uses_no_shuffle_or_python_udf(spark, small):
    for df in flatten_lines(ExportedTables(spark, small).landing_lines()):
        plan = get_physical_plan(df)
        assert not re.search("Exchange|Python|Arrow", plan)
        assert not re.search(r"Filter.*from_json", plan)


def test_version_join_prunes_scan_to_join_keys(spark, small):
    scans = [
        line
        for line in get_physical_plan(operators.version_join(spark, small)).splitlines()
        if "FileScan" in line
    ]
    assert any(
        line.endswith("struct<id:bigint,datalog:timestamp,rating_lastUpdate:timestamp>")
        for line in scans
    )


def test_date_range_filter_is_pushed_down(spark, small):
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(timestamp",
        get_physical_plan(operators.date_range_filter(spark, small)),
    )


def test_page_counts_and_day_outcomes_do_not_shuffle_response_bodies(spark, small):
    for result_df in (
        sources.page_counts(spark, small),
        compute_day_outcomes(summarize_pages(ExportedTables(spark, small).api_pages())),
    ):
        post_shuffle_plan = get_physical_plan(result_df).rpartition("Exchange")[0]
        assert "body" not in post_shuffle_plan


def test_api_paged_scan_avoids_shuffle_and_pushes_down_day_filter(spark, small):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(
        sources.api_paged_scan(session, small).where("day = '2024-10-02'")
    )
    assert not re.search(r"\bExchange|Python|Arrow", plan)
    assert re.search(r"api_pages.*PushedFilters: \[.*EqualTo\(day,2024-10-02", plan)


def test_merge_does_not_shuffle_stored_rows(spark, small, tmp_path, monkeypatch):
    session = spark.newSession()
    plans = {}
    original_stage = TableStore.stage
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    current_store = Lake(session, str(tmp_path), "stg", n_buckets=3).current
    tables = ExportedTables(session, small)
    for month in (1, 2):
        merge(
            current_store,
            tables.raw_surveys().where(F.month("datalog") == month),
            tables.raw_revisions(),
        )

    def stage_spy(store, name, df):
        plans[name] = get_physical_plan(df)
        return original_stage(store, name, df)

    monkeypatch.setattr(TableStore, "stage", stage_spy)
    compare_with_stored(current_store, tables.raw_surveys())
    for plan in (
        plans["contenders"],
        plans["won_ties"],
        get_physical_plan(current_store.read("surveys")),
    ):
        scan_ancestors = [
            ancestors
            for node, ancestors in iter_plan_with_ancestors(plan)
            if re.search("FileScan.*survey_lake_", node)
        ]
        assert len(scan_ancestors) == 2
        # Stored rows may be shuffled only after a join has matched them to a delivery.
        assert all(
            "Join" in ancestors and "Exchange" not in ancestors.partition("Join")[2]
            for ancestors in scan_ancestors
        )


@pytest.mark.parametrize(
    "query",
    [
        operators.oldest_first_pages,
        operators.version_rank,
        quality.delivery_outcomes,
        reports.customer_return_rate,
        reports.detractor_call_list,
        reports.detractor_follow_up,
        reports.survey_history,
    ],
)
def test_ordered_reports_partition_windows_by_slice(spark, small, query):
    plan = get_physical_plan(query(spark, small))
    assert re.search(r"hashpartitioning\(_slice", plan)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan)


def test_group_aggregates_use_skew_join_for_hot_key(spark):
    session = configure_session(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(0, 30_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    totals_df = (
        with_group_aggregates(skewed_df, ["key"], F.count("*").alias("n"))
        .groupBy("key")
        .agg(F.sum("n").alias("n"), F.max("id"))
    )
    assert max(row.n for row in totals_df.collect()) == 10_000**2
    assert "skew=true" in get_physical_plan(totals_df)
