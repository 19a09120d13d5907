"""Tests for quality ranking, using held-out accuracy and synthetic noisy text."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from survey_lake.llm import quality_ranking, queries
from tests.compare import assert_same_rows, sorted_column_values, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_exported_rows,
    generate_text,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def generate_noisy_text(rng, n_noise_tokens):
    """Generate synthetic text with trailing noise tokens; more noise means lower quality."""
    return generate_text(rng, 100) + " ###" * n_noise_tokens


@pytest.fixture(scope="module")
def ranker(spark):
    rng = random.Random(1)
    docs_df = documents(
        spark, [(i, generate_noisy_text(rng, 2 * i)) for i in range(60)]
    )
    pairs = [sorted(rng.sample(range(60), 2)) for _ in range(400)] + [
        [0, 999],
        [None, 1],
    ]
    return quality_ranking.fit(
        docs_df, spark.createDataFrame(pairs, "better long, worse long")
    )


def test_features_are_independent_of_other_rows_in_batch():
    texts = [*EDGE_CASE_TEXTS, "a a a b", "b"]
    batch_features = quality_ranking.extract_text_features(pa.array(texts))
    assert np.isfinite(batch_features).all()
    per_text_features = [
        quality_ranking.extract_text_features(pa.array([text], pa.string()))
        for text in texts
    ]
    assert np.array_equal(batch_features, np.vstack(per_text_features))


def test_learned_ranking_generalizes_to_unseen_texts(spark, ranker):
    rng = random.Random(2)
    docs_df = documents(
        spark, [(i, generate_noisy_text(rng, 12 * i)) for i in range(10)]
    )
    ranked = records(
        quality_ranking.rank(
            docs_df, ranker, drop_quantile=0.3, score_at_cut=0.3
        ).orderBy("doc_id")
    )
    assert [row["quantile"] for row in ranked] == [i / 10 for i in reversed(range(10))]
    assert (
        [row["kept"] for row in ranked]
        == [row["score"] >= 0.3 for row in ranked]
        == [True] * 7 + [False] * 3
    )


def test_fit_matches_reference_gradient_descent(spark):
    rng, ridge = random.Random(3), 0.5
    texts = [generate_noisy_text(rng, rng.randrange(40)) for _ in range(12)]
    pairs = [rng.sample(range(12), 2) for _ in range(80)]
    preferences_df = spark.createDataFrame(pairs, "better long, worse long")
    model = quality_ranking.fit(
        documents(spark, list(enumerate(texts))), preferences_df, ridge=ridge
    )

    features = quality_ranking.extract_text_features(pa.array(texts))
    scaled = features / (features.std(axis=0) + 0.01)
    weights = np.zeros(features.shape[1])
    for _ in range(600):
        odds = np.exp(scaled @ weights)
        gradient = sum(
            (scaled[a] - scaled[b]) * odds[b] / (odds[a] + odds[b]) for a, b in pairs
        ) / len(pairs)
        weights += 0.1 * (gradient - ridge * weights)
    expected = scaled @ weights - (scaled @ weights).mean()
    assert (features - model.centre) @ model.weights == pytest.approx(
        expected, abs=1e-4
    )


def test_best_quantile_minimizes_misclassified_labels(spark, ranker):
    rng = random.Random(2)
    ranking = quality_ranking.Ranking.of(
        documents(spark, [(i, generate_noisy_text(rng, 12 * i)) for i in range(10)]),
        ranker,
    )
    assert (
        ranking.best_quantile(
            make_labels_df(spark, list(enumerate([1, 0, 1, 1, 1, 1, 0, 0, 1, 0])))
        )
        == 0.4
    )
    assert sorted_column_values(ranking.cut(0.4).where("kept"), "doc_id") == list(
        range(6)
    )
    assert (
        ranking.cut(0).where("NOT kept").isEmpty()
        and ranking.cut(1).where("kept").isEmpty()
    )


def test_scores_edge_case_duplicate_and_very_long_texts(spark, ranker):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "same"),
        (50, "same"),
        (50, "same"),
        (51, "long " * 400_000),
    ]
    ranked = records(
        quality_ranking.rank(documents(spark, rows), ranker, drop_quantile=0.5)
    )
    scores = {row["doc_id"]: row["score"] for row in ranked}
    assert len(ranked) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[None] == scores[50]
    assert (
        quality_ranking.rank(documents(spark, []), ranker, drop_quantile=0.5).count()
        == 0
    )


@pytest.mark.parametrize(
    ("labels", "kept"),
    [([], True), ([(1, 1), (2, None), (None, 0)], True), ([(1, 0)], False)],
)
def test_all_texts_tie_when_a_label_class_is_missing(spark, labels, kept):
    docs_df = documents(spark, [(1, "one"), (2, "two words")])
    labels = make_labels_df(spark, labels)
    ranker = quality_ranking.fit(
        docs_df, quality_ranking.build_preference_pairs(labels)
    )
    assert sorted_column_values(
        quality_ranking.rank(docs_df, ranker, labels=labels), "kept"
    ) == [kept, kept]


def test_held_out_accuracy(spark, small):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_exported_rows(small, "labels")
    }
    predictions = records(queries.document_quality(spark, small))
    is_correct = [
        row["predicted"] == true_labels[row["doc_id"]]
        for row in predictions
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert len(predictions) == len(read_exported_rows(small, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in predictions)
    assert sum(is_correct) / len(is_correct) >= 0.97


def test_held_out_labels_do_not_affect_scores(spark, small, tmp_path):
    labels = read_exported_rows(small, "labels")
    for row in labels:
        row["quality"] ^= zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    for name, rows in {
        "labels": labels,
        "documents": read_exported_rows(small, "documents"),
    }.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert_same_rows(
        queries.document_quality(spark, str(tmp_path)),
        queries.document_quality(spark, small),
    )
