"""Tests for near-duplicate document grouping against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from survey_lake.llm import queries, shingle_join
from survey_lake.llm.shingle_join import (
    group_near_duplicates,
    drop_near_duplicate_documents,
    find_similar_pairs,
)
from survey_lake.llm.texts import window_hashes
from tests.compare import assert_same_rows, sorted_column_values, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    read_exported_rows,
    assign_random_ids,
    generate_text,
)


def build_shingle_sets(rows, width):
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    return shingle_sets


def brute_force(rows, width, similarity):
    shingle_sets = build_shingle_sets(rows, width)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    threshold = Fraction(str(similarity))
    for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets.items(), 2):
        overlap = len(shingles_a & shingles_b)
        if overlap and overlap >= threshold * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": min(components[doc_id]),
        }
        for doc_id in shingle_sets
    ]


@pytest.mark.parametrize(
    ("width", "similarity", "block_size"), [(4, 0.85, 1024), (5, 0.8, 4), (1, 0.5, 7)]
)
def test_groups_are_connected_components_of_similarity_graph(
    spark, width, similarity, block_size
):
    rng = random.Random(width)
    originals = [generate_text(rng, rng.randrange(1, 200)) for _ in range(30)]
    texts = [
        *originals,
        *[text.upper() for text in originals[:5]],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A  B",
        "b a",
    ]
    texts += [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(1, 5))
        for _ in range(150)
    ]
    # Add a transitive chain with dissimilar endpoints, a cluster without its source text, and nested shingle sets.
    texts += [generate_text(rng, 150)]
    for _ in range(25):
        texts += [apply_random_edits(rng, texts[-1], 2)]
    omitted_original = generate_text(rng, 90)
    texts += [
        apply_random_edits(rng, omitted_original, rng.randrange(1, 4))
        for _ in range(60)
    ]
    texts += [
        " ".join(f"n{i}" for i in range(size + width - 1))
        for size in (16, 17, 20, 25, 84, 100, 125, 170, 200)
    ]
    rows = assign_random_ids(rng, texts)
    result_df = group_near_duplicates(
        documents(spark, rows), width, similarity, block_size
    )
    assert_same_rows(result_df, brute_force(rows, width, similarity))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, rng.randrange(20, 150)) for _ in range(4)]
    rows = assign_random_ids(
        rng,
        [
            *originals * 2,
            None,
            *[
                apply_random_edits(rng, text, rng.randrange(1, 4))
                for text in originals * 20
            ],
        ],
    )
    shingle_sets = build_shingle_sets(rows, 3)
    set_ids = {
        doc_id: (
            min(key for key in shingle_sets if shingle_sets[key] == shingles)
            if shingles
            else None
        )
        for doc_id, shingles in shingle_sets.items()
    }
    pairs = combinations(sorted(set(set_ids.values()) - {None}), 2)
    scored_pairs = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    ]

    pairs_df, membership_df = find_similar_pairs(
        documents(spark, rows), width=3, similarity=0.75, block_size=5
    )
    assert sorted(tuple(row.values()) for row in records(pairs_df)) == [
        pair for pair in scored_pairs if pair[2] >= 0.75
    ]
    assert {row["doc_id"]: row["set_id"] for row in records(membership_df)} == set_ids


def test_hash_collisions_do_not_affect_shingle_counts_or_groups(spark, monkeypatch):
    monkeypatch.setattr(
        shingle_join, "window_hashes", lambda *args: window_hashes(*args) % np.uint64(7)
    )
    rng = random.Random(1)
    originals = [generate_text(rng, 60) for _ in range(6)]
    texts = [
        *originals,
        *[apply_random_edits(rng, text, rng.randrange(1, 4)) for text in originals * 6],
        "a b a b a",
        "b a b a b",
    ]
    # Two words crafted to produce a hash collision.
    rows = assign_random_ids(rng, [*texts, "{y<|p71jɐ)徔kv", "qq}ߊb'hӘ聤iux"])
    assert_same_rows(
        group_near_duplicates(documents(spark, rows), 4, 0.85),
        brute_force(rows, 4, 0.85),
    )


def test_handles_duplicate_rows_null_ids_and_very_long_texts(spark):
    rng = random.Random(1)
    text = generate_text(rng, 100)
    long_text = generate_text(rng, 150_000, 10**6)
    rows = [
        (1, text),
        (1, text),
        (None, text + " more"),
        (2, text),
        (3, long_text),
        (4, apply_random_edits(rng, long_text, 50)),
        (5, None),
    ]
    docs_df = documents(spark, rows)
    actual = {
        (row["doc_id"], row["component_id"])
        for row in records(group_near_duplicates(docs_df))
    }
    assert actual == {(1, 1), (None, 1), (2, 1), (3, 3), (4, 3), (5, 5)}
    deduped_df = drop_near_duplicate_documents(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_column_values(deduped_df, "doc_id") == [None, 1, 1, 3, 5]


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_matches_brute_force_on_exported_documents(spark, small):
    rows = [
        (row["doc_id"], row["text"]) for row in read_exported_rows(small, "documents")
    ]
    assert_same_rows(
        queries.similar_documents(spark, small), brute_force(rows, 4, 0.85)
    )
