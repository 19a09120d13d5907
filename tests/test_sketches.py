"""Test that each sketch estimate is within its documented error bound of the exact result."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from survey_lake.session import materialize
from survey_lake.sketches import bloom, queries, summaries
from tests.compare import records, run_sql


@pytest.fixture(params=["large", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_within_error_bound(spark, folder):
    exact = run_sql(
        folder,
        """SELECT store_id, @start_of('month', rating_dateTime) AS month, count(*) AS n_rows,
            count(DISTINCT customer_id) AS n_customers
        FROM raw_surveys WHERE customer_id IS NOT NULL AND store_id IS NOT NULL AND rating_dateTime IS NOT NULL
        GROUP BY CUBE (store_id, month)""",
    )
    estimates = {
        (row["store_id"], row["month"]): row
        for row in records(queries.approx_distinct_customers(spark, folder))
    }
    assert len(estimates) == exact.num_rows
    for row in records(exact):
        estimate = estimates[row["store_id"], row["month"]]
        assert estimate["n_rows"] == row["n_rows"]
        assert estimate["n_customers"] == pytest.approx(
            row["n_customers"], rel=0.05, abs=2
        )


def test_approx_lag_quantiles_within_rank_error_bound(spark, folder):
    exact = run_sql(
        folder,
        """SELECT @start_of('month', rating_lastUpdate) AS month, list(lag ORDER BY lag) AS lags
        FROM (
            SELECT id, rating_lastUpdate, (epoch_us(min(datalog)) - epoch_us(rating_lastUpdate)) / 1e6 AS lag
            FROM raw_surveys WHERE id IS NOT NULL GROUP BY 1, 2
        )
        WHERE lag IS NOT NULL GROUP BY ROLLUP (month)""",
    )
    lags_by_month = {row["month"]: row["lags"] for row in records(exact)}
    estimates = records(queries.approx_lag_quantiles(spark, folder))
    assert len(estimates) == len(lags_by_month)
    for row in estimates:
        lags = lags_by_month[row["month"]]
        assert (row["n_versions"], row["max_lag"]) == (len(lags), lags[-1])
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert row[column] in lags
            assert bisect_left(lags, row[column]) / len(lags) <= quantile + 0.005
            assert bisect_right(lags, row[column]) / len(lags) >= quantile - 0.005


def test_approx_heavy_keys_within_error_bound(spark, folder):
    exact = run_sql(
        folder,
        """SELECT column_name, value, count(*) AS n_rows, (SELECT count(*) FROM raw_surveys) AS total
        FROM (UNPIVOT raw_surveys ON id, customer_id, employee_id, store_id INTO NAME column_name VALUE value)
        GROUP BY 1, 2""",
    )
    estimates = {
        (row["column_name"], row["value"]): row["n_rows"]
        for row in records(queries.approx_heavy_keys(spark, folder))
    }
    for row in records(exact):
        estimate = estimates.pop((row["column_name"], row["value"]), None)
        frequency = row["n_rows"] / row["total"]
        if estimate is None:
            assert frequency < 0.005
        else:
            assert frequency >= 0.0025
            assert estimate == pytest.approx(
                row["n_rows"], abs=max(1, row["total"] / 1000)
            )
    assert not estimates


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(0, 600_000, numPartitions=12).select(
        F.when(F.col("id") % 200 == 0, -1)
        .when(F.col("id") % 500 == 1, -2)
        .otherwise(F.col("id"))
        .alias("key")
    )
    (heavy_hitter,) = records(summaries.find_heavy_hitters(keys_df, ["key"], lanes=5))
    assert (heavy_hitter["value"], heavy_hitter["n_rows"]) == (
        -1,
        pytest.approx(3000, abs=300),
    )


def test_approx_seen_versions_has_no_false_negatives(spark, folder):
    exact = run_sql(
        folder,
        """SELECT delivery_id, d.id, @time_text(rating.lastUpdate) AS last_update,
            EXISTS (SELECT 1 FROM raw_surveys s WHERE s.id = d.id AND s.rating_lastUpdate = last_update) AS maybe_seen
        FROM survey_docs d ORDER BY 1""",
    )
    estimates = records(
        queries.approx_seen_versions(spark, folder).orderBy("delivery_id")
    )
    mismatches = [
        row
        for row, expected in zip(estimates, records(exact), strict=True)
        if row != expected
    ]
    assert all(
        row["maybe_seen"] and row["id"] is not None and row["last_update"]
        for row in mismatches
    )
    assert (
        len({(row["id"], row["last_update"]) for row in mismatches})
        <= 5 + len(estimates) / 400
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    n = 400_000
    filter_df = materialize(
        bloom.build_filter(spark.range(n), ["id"]), str(tmp_path / "filter")
    )
    assert sum(
        path.stat().st_size for path in tmp_path.glob("filter/*.parquet")
    ) in range(n, 3 * n)
    hits_df = bloom.probe_filter(spark.range(2 * n), ["id"], filter_df, "hit").where(
        "hit"
    )
    assert hits_df.where(F.col("id") < n).count() == n
    assert hits_df.where(F.col("id") >= n).count() < n / 400
