"""Test the generic operators against plain Python reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from survey_lake.model import SURVEYS_SCHEMA
from survey_lake.operators import ordered, ridge
from survey_lake.operators.components import connected_components
from survey_lake.operators.itemsets import find_frequent_itemsets
from survey_lake.operators.naive_bayes import predict_top_labels
from survey_lake.operators.raking import rake
from survey_lake.operators.sessions import with_session_start
from survey_lake.operators.versions import rank_versions
from survey_lake.session import get_shared_folder
from survey_lake.sources.files import list_names
from tests.compare import (
    assert_same_rows,
    sorted_column_values,
    frame,
    get_physical_plan,
    records,
    parse_utc,
)


@pytest.mark.parametrize("slices", [1, 8])
def test_scan_groups_is_independent_of_partition_count(spark, slices):
    spark = spark.newSession()
    spark.conf.set("spark.sql.shuffle.partitions", slices)
    rng = random.Random(0)
    keys = [None] * 300 + [1] * 900 + list(range(2, 100))
    rows = [
        {"key": key, "at": i, "value": rng.choice([None, -3, 0, 5, i])}
        for i, key in enumerate(keys)
    ]
    expected = []
    for key in set(keys):
        group = [row for row in reversed(rows) if row["key"] == key]
        for index, row in enumerate(group):
            preceding = [
                other["value"] for other in group[:index] if other["value"] is not None
            ]
            previous_value = group[index - 1]["value"] if index else None
            measures = {
                "number": index + 1,
                "size": len(group),
                "sum": sum(preceding),
                "max": max(preceding, default=None),
            }
            expected.append(row | measures | {"before": previous_value})

    scanned_df = ordered.scan_groups(
        frame(spark, rows, "key int, at int, value int"),
        ["key"],
        [F.desc("at")],
        number=ordered.row_number(),
        size=ordered.group_size(),
        sum=ordered.sum_before("value"),
        max=ordered.max_before("value"),
        before=ordered.previous_value("value"),
    )
    assert_same_rows(scanned_df, expected)
    assert len(scanned_df.inputFiles()) == slices


def test_rank_versions_assigns_consecutive_ranks_to_duplicates(spark):
    rows = [{"id": 1, "rating_value": 5}] * 25 + [
        {"id": 1, "rating_value": 9},
        {"id": 1},
    ]
    ranked_df = rank_versions(
        frame(spark, rows, SURVEYS_SCHEMA), ["rating_value"], copies_per_row=4
    )
    assert sorted_column_values(ranked_df, "version_rank") == list(range(1, 28))
    assert sorted_column_values(
        ranked_df.where("rating_value = 5"), "version_rank"
    ) == list(range(2, 27))


def test_session_gap_threshold_is_inclusive(spark):
    start = parse_utc("1969-12-31 23:45:00")
    gap = timedelta(minutes=10)
    timestamps = [
        start,
        start,
        start + gap,
        start + 2 * gap,
        start + 3 * gap + timedelta(microseconds=1),
    ]
    events_df = frame(
        spark, [{"key": 1, "at": ts} for ts in timestamps], "key int, at timestamp"
    )
    assert sorted_column_values(
        with_session_start(events_df, ["key"], "at", gap), "started_at"
    ) == [start] * 4 + [timestamps[-1]]


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(node, node + 1) for node in range(-5, 120)]
    star = [(2000, node) for node in range(1000, 1200)]
    edges_df = frame(
        spark,
        [{"a": a, "b": b} for a, b in chain + star + chain + [(7000, 7000)]],
        "a bigint, b bigint",
    )
    expected = [{"node": node, "component": -5, "size": 126} for node in range(-5, 121)]
    expected += [
        {"node": node, "component": 1000, "size": 201}
        for node in [*range(1000, 1200), 2000]
    ]
    checkpoints_before = list_names(spark, get_shared_folder(spark), "*")
    assert_same_rows(connected_components(edges_df), expected)
    assert (
        len(list_names(spark, get_shared_folder(spark), "*"))
        == len(checkpoints_before) + 1
    )


def test_frequent_itemsets_respect_max_size(spark):
    rng = random.Random(1)
    baskets = [sorted(rng.sample("abcdefgh", rng.randrange(6))) for _ in range(60)] + [
        list("abcdefghijklmnopqrstuvwxyz")
    ] * 4
    weights = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3)
        for items in combinations(basket, size)
    )
    baskets_df = frame(
        spark,
        [{"items": basket, "weight": 1} for basket in baskets],
        "items array<string>, weight bigint",
    )
    expected = [
        {"itemset": list(items), "weight": weight}
        for items, weight in weights.items()
        if weight >= 4
    ]
    assert_same_rows(
        find_frequent_itemsets(baskets_df, min_weight=4, max_size=3), expected
    )


@pytest.mark.parametrize("in_memory_entries", [10_000, 0])
def test_ridge_solves_the_normal_equations(spark, in_memory_entries):
    rng = random.Random(2)
    features = ["free", "a", "b", "c", "d"]
    rows = [
        {
            "items": ["free", *sorted(rng.sample(features[1:], rng.randrange(3)))],
            "target": rng.randrange(11),
        }
        for _ in range(80)
    ]
    rows.append({"items": [], "target": 3})
    design = np.array(
        [[feature in row["items"] for feature in features] for row in rows], float
    )
    coefficients = np.linalg.solve(
        design.T @ design + np.diag([0, 2, 2, 2, 2]),
        design.T @ [row["target"] for row in rows],
    )

    patterns_df = ridge.aggregate_by_features(
        frame(spark, rows, "items array<string>, target bigint"),
        F.col("items"),
        "target",
    )
    expected = [
        {"feature": feature, "n": int(n), "coefficient": float(coefficient)}
        for feature, n, coefficient in zip(features, design.sum(0), coefficients)
    ]
    assert_same_rows(
        ridge.fit_ridge(patterns_df, 2.0, ["free"], in_memory_entries), expected
    )


def test_ridge_aggregates_features_across_blocks(spark):
    features = ["a", "b", "c", "d"]
    feature_sets = [
        list(items) for size in (1, 2, 3) for items in combinations(features, size)
    ]
    rows = [
        {"items": items, "target": i % 11}
        for i, items in enumerate(feature_sets + feature_sets[3:8])
    ]
    patterns_df = ridge.aggregate_by_features(
        frame(spark, rows, "items array<string>, target bigint"),
        F.col("items"),
        "target",
    )
    assert_same_rows(
        ridge.fit_ridge(patterns_df, 2.0, in_memory_entries=0, block_entries=6),
        ridge.fit_ridge(patterns_df, 2.0),
    )


def test_distributed_ridge_does_not_broadcast_vectors(spark, monkeypatch):
    plans = []
    original_materialize = ridge.materialize

    def materialize_spy(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_materialize(df, *args, **kwargs)

    training_df = frame(
        spark,
        [{"items": ["a", "b"], "target": 8}],
        "items array<string>, target bigint",
    )
    patterns_df = ridge.aggregate_by_features(training_df, F.col("items"), "target")
    monkeypatch.setattr(ridge, "materialize", materialize_spy)
    assert sorted_column_values(
        ridge.fit_ridge(patterns_df, 2.0, in_memory_entries=0), "coefficient"
    ) == pytest.approx([2, 2])
    assert any("Join" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)


@pytest.mark.parametrize("cells_per_task", [100, 0])
def test_raking_scales_dimensions_sequentially(spark, cells_per_task):
    rng = random.Random(3)
    cells = [
        {"group": g, "x": x, "y": y, "n": rng.randint(1, 30)}
        for g in (1, 2)
        for x in "ab"
        for y in "cde"
    ][:-1]
    expected = [cell | {"weight": 1.0} for cell in cells]
    for dimension in ["x", "y"] * 2:
        target_totals = Counter()
        weighted_totals = defaultdict(float)
        for cell in expected:
            target_totals[cell[dimension]] += cell["n"]
            weighted_totals[cell["group"], cell[dimension]] += (
                cell["n"] * cell["weight"]
            )
        for cell in expected:
            cell["weight"] *= (
                target_totals[cell[dimension]]
                / weighted_totals[cell["group"], cell[dimension]]
            )
    cells_df = frame(spark, cells, "group int, x string, y string, n bigint")
    assert_same_rows(rake(cells_df, "group", ["x", "y"], 2, cells_per_task), expected)


def test_naive_bayes_falls_back_to_priors_without_known_terms(spark):
    examples = [{"terms": ["slow"], "labels": ["queue"]}] * 3 + [
        {"terms": [], "labels": ["staff"]}
    ] * 2
    examples += [
        {"terms": ["dear"], "labels": ["price"]},
        {"terms": ["odd"], "labels": []},
    ]
    texts = [
        {"id": 1, "terms": ["dear"]},
        {"id": 2, "terms": ["unheard"]},
        {"id": 3, "terms": []},
    ]
    predictions_df = predict_top_labels(
        frame(spark, texts, "id int, terms array<string>"),
        frame(spark, examples, "terms array<string>, labels array<string>"),
        limit=2,
    )
    predicted_labels = [
        row["label"] for row in records(predictions_df.orderBy("id", "rank"))
    ]
    assert predicted_labels == ["price", "queue", "queue", "staff", "queue", "staff"]
