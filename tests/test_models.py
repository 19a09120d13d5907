"""Tests that validate the models against exact reference solutions and held-out surveys."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Observation
from pyspark.sql import functions as F

from survey_lake.model import SURVEYS_SCHEMA
from survey_lake.models import (
    comments,
    forecast,
    held_out,
    queries,
    risk,
    segments,
    topics,
)
from survey_lake.sources.tables import SCHEMAS, ExportedTables
from tests.compare import (
    assert_same_rows,
    sorted_column_values,
    frame,
    records,
    run_sql,
    parse_utc,
)


@pytest.fixture(params=["small", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def observed(spark):
    """Return the Spark session after running a query with an Observation, as every ingest does."""
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("n")).collect()
    assert observation.get == {"n": 3}
    return spark


@pytest.fixture
def fitted_widths(monkeypatch):
    """Record the feature count of each logistic regression fitted during the test."""
    feature_counts = []
    original_fit = LogisticRegression.fit

    def fit_and_record(estimator, df):
        model = original_fit(estimator, df)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", fit_and_record)
    return feature_counts


def solve_dense_ridge(observations: list[dict], penalty_fn) -> dict:
    """Solve the ridge normal equations and return each feature's count and coefficient."""
    feature_names = sorted(
        {feature for row in observations for feature in row["features"]}
    )
    design = np.array(
        [[name in row["features"] for name in feature_names] for row in observations],
        float,
    )
    targets = [row["target"] for row in observations]
    coefficients = np.linalg.solve(
        design.T @ design + np.diag([penalty_fn(name) for name in feature_names]),
        design.T @ targets,
    )
    return {
        name: (int(n), float(value))
        for name, n, value in zip(feature_names, design.sum(0), coefficients)
    }


def area_under_curve(pdf: pd.DataFrame, label_col: str, prediction_col: str) -> float:
    is_positive = pdf[label_col].astype(bool)
    ranks = pdf[prediction_col].rank()
    n_positive = is_positive.sum()
    return (ranks[is_positive].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * (len(pdf) - n_positive)
    )


def test_store_employee_and_journey_effects(spark, folder):
    sql = "SELECT store_id AS store, employee_id AS employee, @label(journey) AS journey, rating_value FROM @answers"
    rows = records(run_sql(folder, sql))
    mean = np.mean([row["rating_value"] for row in rows])
    observations = [
        {
            "target": row.pop("rating_value") - mean,
            "features": [(k, str(v)) for k, v in row.items() if v is not None],
        }
        for row in rows
    ]
    expected = [
        {
            "factor": factor,
            "level": level,
            "n_answers": n,
            "adjusted_rating": float(mean + effect),
        }
        for (factor, level), (n, effect) in solve_dense_ridge(
            observations, lambda _: 10
        ).items()
    ]
    assert_same_rows(queries.store_employee_effects(spark, folder), expected)


def test_motive_effects(spark, folder):
    sql = """SELECT rating.value AS target, [''] AS intercept, @labels(rating.motives.negative) AS negative,
        @labels(rating.motives.positive) AS positive FROM @current_documents WHERE target BETWEEN 0 AND 10"""
    observations = [
        {
            "target": row.pop("target"),
            "features": [
                (polarity, motive) for polarity in row for motive in row[polarity]
            ],
        }
        for row in records(run_sql(folder, sql))
    ]
    expected = [
        {
            "polarity": polarity,
            "motive": motive,
            "n_surveys": n,
            "coefficient": coefficient,
        }
        for (polarity, motive), (n, coefficient) in solve_dense_ridge(
            observations, lambda feature: int(feature[0] != "intercept")
        ).items()
    ]
    assert_same_rows(queries.motive_drivers(spark, folder), expected)


def test_mix_adjusted_score(spark, folder):
    sql = """SELECT @start_of('month', rating_dateTime) AS month, @points AS points, @label(journey) AS a,
        @label("type") AS b, @label(rating_source) AS c FROM @answers WHERE rating_dateTime IS NOT NULL"""
    answers = run_sql(folder, sql).to_pandas().fillna("").assign(weight=1.0)
    for factor in "abc" * 20:
        target_share = answers.groupby(factor)["weight"].transform("size") / len(
            answers
        )
        monthly_weight = answers.groupby(["month", factor])["weight"].transform("sum")
        answers["weight"] *= target_share / (
            monthly_weight / answers.groupby("month")["weight"].transform("sum")
        )
    expected = [
        {
            "month": month,
            "n_answers": len(group),
            "score": float(group.points.mean()),
            "adjusted_score": float(np.average(group.points, weights=group.weight)),
            "effective_n": float(group.weight.sum() ** 2 / (group.weight**2).sum()),
        }
        for month, group in answers.groupby("month")
    ]
    assert_same_rows(queries.mix_adjusted_score(spark, folder), expected)


@pytest.mark.parametrize("tables", ["small", "large"])
def test_detractor_risk_meets_auc_threshold_and_is_calibrated(request, spark, tables):
    predictions = queries.detractor_risk(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    holdout = predictions[predictions.held_out].dropna()
    assert predictions.risk.between(0, 1).all() and len(holdout) >= 400
    assert area_under_curve(holdout, "is_detractor", "risk") >= 0.63
    assert holdout.risk.mean() == pytest.approx(holdout.is_detractor.mean(), abs=0.07)


def test_recovery_propensity_meets_auc_threshold(spark, large):
    holdout = (
        queries.recovery_propensity(spark, large).where("held_out").toPandas().dropna()
    )
    assert len(holdout) >= 800
    assert area_under_curve(holdout, "recovered", "propensity") >= 0.58


def test_held_out_ratings_do_not_leak_into_risk_predictions(spark, awkward):
    surveys = ExportedTables(spark, awkward).surveys()
    predictions = risk.predict_detractor_risk(surveys)
    sql = """SELECT id, id % 5 = 0 AS held_out,
        CASE WHEN rating_value BETWEEN 0 AND 10 THEN rating_value <= 6 END AS is_detractor FROM @surveys"""
    assert_same_rows(predictions.drop("risk"), run_sql(awkward, sql))
    modified_surveys = surveys.withColumn(
        "rating_value", F.when(held_out(), 0).otherwise(F.col("rating_value"))
    )
    assert_same_rows(
        risk.predict_detractor_risk(modified_surveys).select("id", "risk"),
        predictions.select("id", "risk"),
    )


def test_recovery_is_predicted_for_initial_detractors(spark, awkward):
    sql = """WITH dated AS (SELECT * FROM raw_surveys WHERE rating_lastUpdate IS NOT NULL),
        earliest AS (SELECT id, rating_value AS began FROM dated QUALIFY @recency(id) = count(*) OVER (PARTITION BY id))
        SELECT id, id % 5 = 0 AS held_out,
            CASE WHEN rating_value BETWEEN 0 AND 10 THEN rating_value >= 7 END AS recovered
        FROM earliest JOIN @surveys USING (id) WHERE began BETWEEN 0 AND 6"""
    predictions = queries.recovery_propensity(spark, awkward).where(
        "propensity BETWEEN 0 AND 1"
    )
    assert_same_rows(predictions.drop("propensity"), run_sql(awkward, sql))


def test_single_class_training_data_yields_probabilities(spark):
    surveys = frame(
        spark,
        [{"id": survey_id, "rating_value": 10} for survey_id in range(1, 6)],
        SURVEYS_SCHEMA,
    )
    assert (
        sorted_column_values(risk.predict_detractor_risk(surveys), "risk")
        == [1 / 6] * 5
    )


def test_risk_is_predicted_after_observed_query(observed):
    surveys = [
        {"id": n, "store_id": n % 2, "rating_value": 10 * (n % 2)} for n in range(40)
    ]
    predictions = records(
        risk.predict_detractor_risk(frame(observed, surveys, SURVEYS_SCHEMA))
    )
    assert {row["id"]: row["risk"] > 0.5 for row in predictions} == {
        n: n % 2 == 0 for n in range(40)
    }


def test_recovery_is_predicted_after_observed_query(observed):
    initial = [
        {
            "id": n,
            "store_id": n % 2,
            "rating_value": 3,
            "rating_lastUpdate": parse_utc("2024-01-01"),
        }
        for n in range(40)
    ]
    current = [survey | {"rating_value": 10 * survey["store_id"]} for survey in initial]
    predictions = records(
        risk.predict_recovery_propensity(
            frame(observed, initial, SURVEYS_SCHEMA),
            frame(observed, current, SURVEYS_SCHEMA),
        )
    )
    assert {row["id"]: row["propensity"] > 0.5 for row in predictions} == {
        n: n % 2 == 1 for n in range(40)
    }


def test_recovery_coefficient_count_is_bounded_by_feature_cardinality(
    spark, fitted_widths
):
    initial = [
        {
            "id": n,
            "store_id": n % 2,
            "rating_value": 1,
            "rating_lastUpdate": parse_utc("2024-01-01"),
        }
        for n in range(40)
    ]
    current = [survey | {"rating_value": 10 * survey["store_id"]} for survey in initial]
    risk.predict_recovery_propensity(
        frame(spark, initial, SURVEYS_SCHEMA), frame(spark, current, SURVEYS_SCHEMA)
    )
    # Two stores, plus at most one distinct value for each of the other ten features.
    assert 2 <= fitted_widths[0] <= 12


def test_stores_unseen_in_training_are_scored_without_adding_coefficients(
    spark, fitted_widths
):
    surveys = [
        {"id": n, "store_id": n % 2 if n % 5 else 100 + n, "rating_value": 10 * (n % 2)}
        for n in range(40)
    ]
    risk_scores = sorted_column_values(
        risk.predict_detractor_risk(frame(spark, surveys, SURVEYS_SCHEMA)), "risk"
    )
    assert len(risk_scores) == 40 and 0 < risk_scores[0] < 0.5 < risk_scores[-1] < 1
    # Two stores, plus at most one distinct value for each of the other five features.
    assert 2 <= fitted_widths[0] <= 7


def test_dropping_unused_hash_buckets_preserves_probabilities(spark):
    rng = random.Random(5)
    purchases = [
        {
            "id": n,
            "won": rng.random() < 0.4,
            "store": str(n % 7 if n % 5 else n),
            "spend": rng.choice([None, 0.0, 1.5]),
        }
        for n in range(100)
    ]
    df = frame(
        spark,
        [*purchases, {"id": 101}],
        "id bigint, won boolean, store string, spend double",
    )
    hashed_df = FeatureHasher(
        inputCols=["store", "spend"], outputCol="features", numFeatures=32
    ).transform(df)
    train_df = (
        hashed_df.where(~held_out())
        .withColumn("label", F.col("won").cast("double"))
        .dropna(subset="label")
    )
    reference_model = LogisticRegression(
        regParam=20 / 80, standardization=False, maxIter=25
    ).fit(train_df)
    expected = [
        {
            "id": row.id,
            "chance": float(reference_model.predictProbability(row.features)[1]),
        }
        for row in hashed_df.collect()
    ]
    features = {name: F.col(name) for name in ("store", "spend")}
    predictions = risk.predict_outcome(
        df, "won", features, "chance", max_coefficients=32
    )
    assert_same_rows(predictions.select("id", "chance"), expected)


def test_predicts_base_rate_when_all_features_are_null(spark):
    df = frame(
        spark,
        [{"id": n, "won": n == 1} for n in range(5)],
        "id bigint, won boolean, store string",
    )
    predictions = risk.predict_outcome(df, "won", {"store": F.col("store")}, "chance")
    assert sorted_column_values(predictions, "chance") == pytest.approx([0.25] * 5)


def test_comment_type_classification(spark, folder, small):
    sql = """WITH given AS (
            SELECT satisfaction_survey_id AS id, @label(revisions_history_commentType_new) AS label FROM @revisions
            WHERE label IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY @time_text(revisions_dateTime) DESC, label DESC) = 1)
        SELECT id, id % 5 = 0 AS held_out, label FROM @surveys LEFT JOIN given USING (id)
        WHERE trim(rating_comment, ' ') != ''"""
    predictions = queries.comment_type_model(spark, folder)
    assert_same_rows(predictions.drop("predicted"), run_sql(folder, sql))
    predictions_pdf = predictions.toPandas()
    assert set(predictions_pdf.predicted) <= set(
        predictions_pdf[~predictions_pdf.held_out].label.dropna()
    )
    if folder == small:
        holdout = predictions_pdf[predictions_pdf.held_out].dropna()
        assert len(holdout) >= 60
        assert (holdout.label == holdout.predicted).mean() >= 0.7


def test_predictions_ignore_case_and_held_out_labels(spark, awkward):
    tables = ExportedTables(spark, awkward)
    uppercased_surveys = tables.surveys().withColumn(
        "rating_comment", F.upper(F.replace("rating_comment", F.lit("ﬁ"), F.lit("?")))
    )
    label = F.col("revisions_history_commentType_new")
    relabelled_revisions = tables.raw_revisions().withColumn(
        "revisions_history_commentType_new",
        F.when(F.col("satisfaction_survey_id") % 5 == 0, "other").otherwise(label),
    )
    assert_same_rows(
        comments.predict_comment_types(uppercased_surveys, relabelled_revisions).drop(
            "label"
        ),
        queries.comment_type_model(spark, awkward).drop("label"),
    )


def test_motive_suggestions_meet_hit_rate_threshold(spark, large):
    sql = """SELECT id, @labels(rating.motives.negative) AS own FROM @current_documents
        WHERE trim(rating.comment, ' ') != ''"""
    actual_motives = {
        row["id"]: set(row["own"]) for row in records(run_sql(large, sql))
    }
    suggestions = defaultdict(set)
    for row in records(queries.motive_suggestion(spark, large)):
        suggestions[row["id"]].add(row["motive"])
    assert {
        survey_id: len(motives) for survey_id, motives in suggestions.items()
    } == dict.fromkeys(actual_motives, 3)
    hits = [
        bool(motives & suggestions[survey_id])
        for survey_id, motives in actual_motives.items()
        if survey_id % 5 == 0 and motives
    ]
    assert len(hits) >= 300
    assert np.mean(hits) >= 0.55


def test_topic_model_recovers_synthetic_topics_and_monthly_shares(spark):
    # Synthetic comments: January is mostly about parking, which has no selectable motive.
    topic_terms = {
        "parking": ["vaga", "garagem", "carro", "cancela"],
        "queue": ["fila", "caixa", "demora", "espera"],
    }
    rng = random.Random(4)
    surveys = [
        {
            "rating_comment": " de ".join(rng.sample(topic_terms[topic], 3)),
            "rating_dateTime": parse_utc(f"2024-0{month}-15"),
            "rating_motives_negative_description": (
                "[Fila]" if topic == "queue" else None
            ),
        }
        for month, topic_mix in (
            (1, ["parking"] * 4 + ["queue"]),
            (2, ["parking"] + ["queue"] * 4),
        )
        for topic in topic_mix * 60
    ]
    surveys += [{"rating_comment": "😀"}, {"rating_comment": " "}, {}]
    monthly_topics = records(
        topics.compute_monthly_topics(frame(spark, surveys, SURVEYS_SCHEMA), n_topics=2)
    )
    parking_by_month = {
        row["month"].month: row
        for row in monthly_topics
        if set(row["terms"].split(", ")[:4]) == set(topic_terms["parking"])
    }
    assert len(monthly_topics) == 4
    assert (parking_by_month[1]["n_comments"], parking_by_month[2]["n_comments"]) == (
        240,
        60,
    )
    assert parking_by_month[1]["share"] > 0.65 > 0.35 > parking_by_month[2]["share"]
    assert parking_by_month[1]["unticked_share"] > 0.9


@pytest.mark.parametrize("tables", ["small", "large", "awkward"])
def test_stores_are_assigned_to_nearest_centroid(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT store.id AS store_id, unnest(@labels(rating.motives.negative)) AS motive FROM @current_documents"
    mentions = run_sql(data_dir, sql).to_pandas().dropna()
    counts = pd.crosstab(mentions.store_id.astype(int), mentions.motive).loc[
        lambda pdf: pdf.sum(axis=1) >= 5
    ]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    assignments = (
        queries.store_segments(spark, data_dir)
        .toPandas()
        .set_index("store_id")
        .sort_index()
    )
    assert assignments.n_mentions.to_dict() == counts.sum(axis=1).to_dict()
    assert set(assignments.segment) == {1, 2, 3, 4, 5}
    centroids = profiles.groupby(assignments.segment).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[range(len(assignments)), assignments.segment - 1], abs=1e-7
    )
    assert (assignments.distance <= distances.min(axis=1) + 0.01).all()
    if len(assignments) >= 20:
        assert (assignments.distance**2).sum() <= 0.75 * (
            (profiles - profiles.mean()) ** 2
        ).sum().sum()


@pytest.mark.parametrize("motives", ["aaa", "aabbc"])
def test_segment_count_is_capped_by_distinct_profiles(spark, motives):
    documents = [
        {
            "delivery_id": n,
            "id": n,
            "store": {"id": n // 5},
            "rating": {"motives": {"negative": [{"description": motives[n // 5]}]}},
        }
        for n in range(5 * len(motives))
    ]
    assignments = segments.segment_stores(
        frame(spark, documents, SCHEMAS["survey_docs"])
    )
    assert set(sorted_column_values(assignments, "segment")) == set(
        range(1, len(set(motives)) + 1)
    )
    assert sorted_column_values(assignments, "distance") == [0.0] * len(motives)


def test_segments_converge_on_full_profiles_when_motives_share_dimensions(spark):
    rng = np.random.default_rng(1)
    motives_by_store = [
        rng.choice(8, 12, p=rng.dirichlet([0.5] * 8)) for _ in range(20)
    ]
    mentions = [
        (store_id, {"negative": [{"description": f"m{n}"}]})
        for store_id, motive_ids in enumerate(motives_by_store)
        for n in motive_ids
    ]
    documents = [
        {
            "delivery_id": n,
            "id": n,
            "store": {"id": store_id},
            "rating": {"motives": motives},
        }
        for n, (store_id, motives) in enumerate(mentions)
    ]
    assignments = segments.segment_stores(
        frame(spark, documents, SCHEMAS["survey_docs"]), 3, max_dimensions=2
    )
    cluster_labels = (
        assignments.toPandas().sort_values("store_id").segment.to_numpy() - 1
    )
    profiles = np.array(
        [np.bincount(motive_ids, minlength=8) / 12 for motive_ids in motives_by_store]
    )
    centroids = np.array(
        [profiles[cluster_labels == label].mean(axis=0) for label in range(3)]
    )
    assert (
        np.linalg.norm(profiles[:, None] - centroids, axis=2).argmin(axis=1)
        == cluster_labels
    ).all()


@pytest.mark.parametrize("tables", ["small", "large"])
def test_forecast_outperforms_four_week_same_weekday_baseline(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    sql = "SELECT store_id, @day(rating_dateTime) AS day FROM @surveys WHERE store_id IS NOT NULL AND day IS NOT NULL"
    counts = Counter(
        (row["store_id"], row["day"]) for row in records(run_sql(data_dir, sql))
    )
    holdout_start = max(day for _, day in counts) - timedelta(days=13)
    rows = records(queries.volume_forecast(spark, data_dir))
    assert len(rows) == 14 * len(
        {store_id for store_id, day in counts if day < holdout_start}
    )
    forecast_sse = baseline_sse = 0.0
    for row in rows:
        assert (
            row["actual"] == counts[row["store_id"], row["day"]]
            and row["forecast"] >= 0
        )
        week_offset = (row["day"] - holdout_start).days // 7
        baseline = np.mean(
            [
                counts[row["store_id"], row["day"] - timedelta(weeks=week_offset + lag)]
                for lag in range(1, 5)
            ]
        )
        forecast_sse += (row["forecast"] - row["actual"]) ** 2
        baseline_sse += (baseline - row["actual"]) ** 2
    assert forecast_sse <= 0.95 * baseline_sse


def test_held_out_days_do_not_leak_into_forecast(spark):
    def run_backtest(last_day_count: int) -> list[float]:
        days = [0, 1, 1, 2] + [16] * last_day_count
        surveys = [
            {
                "store_id": 1,
                "rating_dateTime": parse_utc("2024-01-01") + timedelta(days=day),
            }
            for day in days
        ]
        return sorted_column_values(
            forecast.backtest_volume(frame(spark, surveys, SURVEYS_SCHEMA)), "forecast"
        )

    assert run_backtest(1) == run_backtest(50)
    assert min(run_backtest(1)) > 0


def test_forecast_reproduces_stable_weekly_seasonality(spark):
    monday = parse_utc("2024-01-01")
    weekday_counts = {1: [2, 2, 2, 2, 2, 4, 0], 2: [1, 1, 1, 1, 1, 2, 0]}
    surveys = [{"store_id": 1}, {"rating_dateTime": monday}] + [
        {"store_id": store_id, "rating_dateTime": monday + timedelta(days=day)}
        for store_id, counts in weekday_counts.items()
        for day in range(20)
        for _ in range(counts[day % 7])
    ]
    expected = [
        {
            "store_id": store_id,
            "day": monday.date() + timedelta(days=day),
            "forecast": float(counts[day % 7]),
        }
        for store_id, counts in weekday_counts.items()
        for day in range(20, 34)
    ]
    assert_same_rows(
        forecast.forecast_volume(frame(spark, surveys, SURVEYS_SCHEMA)), expected
    )
