"""Tests for BM25 search against a brute-force reference that scores every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from survey_lake.llm import queries
from survey_lake.llm.ball_tree import TopKSearch, Vectors, build_ball_tree
from survey_lake.llm.lexical_search import BM25Scoring, search
from survey_lake.llm.texts import sizes_to_offsets
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_text,
    run_spec,
)


def count_terms(text):
    return Counter(
        re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
    )


def brute_force(rows, items, k=10, k1=8, b=75):
    docs = [
        (doc_id, doc_terms) for doc_id, text in rows if (doc_terms := count_terms(text))
    ]
    n_docs = len(docs)
    total_terms = sum(doc_terms.total() for _, doc_terms in docs)
    doc_freq = Counter(term for _, doc_terms in docs for term in doc_terms)

    def bm25_score(query_terms, doc_terms):
        length_norm = 100 - b + b * doc_terms.total() * n_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms & doc_terms
        }
        return sum(
            query_terms[t]
            * w
            * (10**9 * doc_terms[t] // (1000 * doc_terms[t] + k1 * length_norm))
            for t, w in idf.items()
        )

    for item_id, query_terms in (
        (item_id, count_terms(text)) for item_id, text in items
    ):
        ranked = sorted(
            (-bm25_score(query_terms, doc_terms), doc_id)
            for doc_id, doc_terms in docs
            if doc_id is not None
        )
        for rank, (neg_score, doc_id) in enumerate(ranked[:k], 1):
            if neg_score:
                yield {
                    "item_id": item_id,
                    "rank": rank,
                    "doc_id": doc_id,
                    "score": -neg_score,
                }


def make_items_df(spark, items):
    return documents(spark, items).withColumnsRenamed(
        {"doc_id": "item_id", "row": "query", "size": "score"}
    )


def tree_of(matrix, ids, leaf_size):
    rows, terms = np.nonzero(matrix)
    return build_ball_tree(
        ids,
        Vectors(
            sizes_to_offsets(np.count_nonzero(matrix, axis=1)),
            terms,
            matrix[rows, terms],
        ),
        leaf_size,
    )


def collect_member_ids(node):
    return (
        np.concatenate([collect_member_ids(child) for child in node.halves])
        if node.halves
        else node.ids
    )


def collect_tree_nodes(node):
    return [
        node,
        *[
            descendant
            for child in node.halves
            for descendant in collect_tree_nodes(child)
        ],
    ]


@pytest.mark.parametrize("seed", range(12))
def test_upper_bounds_hold_and_top_k_is_exact(seed):
    rng = np.random.default_rng(seed)
    n_terms = rng.choice([1, 2, 30])
    weight_limit = rng.choice([3, 10**6])
    matrix = rng.integers(1, weight_limit, (150, n_terms)) * (
        rng.random((150, n_terms)) < 0.3
    )
    matrix = matrix[matrix.any(axis=1)]
    tree = tree_of(matrix, np.arange(len(matrix)), leaf_size=rng.choice([1, 5]))
    for _ in range(10):
        terms = np.flatnonzero(rng.random(n_terms + 2) < 0.5)
        query = TopKSearch(
            terms, rng.integers(0, rng.choice([3, 10**10]), len(terms)), k=7
        )
        scores = np.pad(matrix, ((0, 0), (0, 2)))[:, terms] @ query.weights
        assert all(
            node.bound(query) >= scores[collect_member_ids(node)].max()
            for node in collect_tree_nodes(tree)
        )
        query.visit(tree)
        assert query.results() == [
            (row, scores[row])
            for row in np.argsort(-scores, kind="stable")[:7]
            if scores[row]
        ]


def test_prunes_unrelated_topics_and_later_duplicates():
    rng = np.random.default_rng(1)
    topic_matrix = np.kron(
        np.eye(8, dtype=np.int64), np.ones((128, 10), np.int64)
    ) * rng.integers(900, 1000, (1024, 80))
    for matrix, max_scored in ((topic_matrix, 160), (np.full((1024, 80), 500), 16)):
        query = TopKSearch(np.arange(30, 35), np.full(5, 1000), k=10)
        query.visit(tree_of(matrix, rng.permutation(1024), leaf_size=16))
        assert len(query.results()) == 10 and query.n_scored <= max_scored


@pytest.mark.parametrize(
    ("k", "k1", "b", "block_bytes", "leaf_size"),
    [(10, 8, 75, 1 << 20, 32), (3, 0, 100, 1500, 2)],
)
def test_ranking_matches_brute_force(spark, k, k1, b, block_bytes, leaf_size):
    rng = random.Random(k)
    texts = [generate_text(rng, rng.randrange(1, 80)) for _ in range(150)]
    texts += [
        *[texts[0]] * 100,
        *[apply_random_edits(rng, texts[1], 2) for _ in range(40)],
        *EDGE_CASE_TEXTS,
        "A_b-C 1.2 É",
    ]
    rows = assign_random_ids(rng, texts)
    items = list(
        enumerate(
            [
                *texts[:2],
                *[generate_text(rng, 6).upper() for _ in range(12)],
                *EDGE_CASE_TEXTS,
                "c 2 2 é",
                "unknown",
            ]
        )
    )
    result_df = search(
        documents(spark, rows),
        make_items_df(spark, items),
        k,
        BM25Scoring(k1, b),
        block_bytes,
        leaf_size,
    )
    assert_same_rows(result_df, list(brute_force(rows, items, k, k1, b)))


def test_handles_duplicate_rows_null_ids_and_very_long_texts(spark):
    many_terms_text = " ".join(f"t{i}" for i in range(200_000))
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a a a"),
        (2, "b " * 500_000),
        (3, "c"),
        *[(4 + n, many_terms_text) for n in range(4)],
    ]
    items = [
        (1, "a b"),
        (1, "a b"),
        (None, "b " * 300_000),
        (2, f"{many_terms_text} c"),
    ]
    assert_same_rows(
        search(documents(spark, rows).coalesce(1), make_items_df(spark, items)),
        list(brute_force(rows, items)),
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, "a")], [(1, "?")])]
)
def test_no_matches_returns_empty_result_with_schema(spark, rows, items):
    result_df = search(documents(spark, rows), make_items_df(spark, items))
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert result_df.count() == 0


def test_matches_spec_on_exported_tables(spark, small):
    assert_same_rows(
        queries.benchmark_matches(spark, small),
        run_spec(small, queries.benchmark_matches),
    )
