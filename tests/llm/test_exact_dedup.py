"""Tests for exact deduplication, using its SQL spec and a brute-force comparison of full texts."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from survey_lake.llm import queries
from survey_lake.llm.exact_dedup import split_into_chunks, group_exact_duplicates
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    assign_random_ids,
    generate_text,
    run_spec,
)


def brute_force(rows):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield {
            "doc_id": doc_id,
            "keep_id": keep_id,
            "group_size": len(group_ids),
            "kept": doc_id == keep_id,
            "text_sha256": hashlib.sha256(ascii_lower(text).encode()).hexdigest(),
        }


def test_chunking_is_lossless_and_realigns_after_insertion(spark):
    rng = random.Random(1)
    text = "\n".join(generate_text(rng, rng.randrange(1, 40)) for _ in range(200))
    docs = documents(
        spark,
        list(enumerate([text, "inserted " + text, "𝒳" * 1000, *EDGE_CASE_TEXTS[1:]])),
    )
    results = records(
        docs.select(
            "doc_id", "text", split_into_chunks(F.col("text"), 100, 400).alias("chunks")
        ).orderBy("doc_id")
    )
    assert all(
        "".join(row["chunks"]) == row["text"] and max(map(len, row["chunks"])) <= 400
        for row in results
    )
    assert len(set(results[0]["chunks"]) & set(results[1]["chunks"])) > 0.9 * len(
        results[0]["chunks"]
    )


@pytest.mark.parametrize(
    "settings", [{}, {"min_chars": 8, "max_chars": 20, "hash_bits": 2}]
)
def test_groups_are_exact_despite_hash_collisions(spark, settings):
    rng = random.Random(2)
    originals = [generate_text(rng, rng.randrange(1, 12)) for _ in range(30)]
    texts = [
        *originals,
        *originals[:9],
        *[text.upper() for text in originals],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    texts += ["É", "é", "K", "\N{KELVIN SIGN}"]
    texts += [
        "first line\nsecond line\n",
        "second line\nfirst line\n",
        "first line\n" * 2,
        "first line\n" * 3,
    ]
    rows = assign_random_ids(rng, texts)
    rows += [
        rows[0],
        rows[0],
        (rows[1][0], "another text"),
        (None, texts[2]),
        (None, "only without an id"),
    ]
    assert_same_rows(
        group_exact_duplicates(documents(spark, rows), **settings),
        list(brute_force(rows)),
    )


def test_distinguishes_long_texts_by_last_character(spark):
    long_text = generate_text(random.Random(3), 400_000)
    rows = [(1, long_text + "a"), (2, long_text + "A"), (3, long_text + "b")]
    assert_same_rows(
        group_exact_duplicates(documents(spark, rows)), list(brute_force(rows))
    )


def test_handles_empty_input(spark):
    assert group_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_sql_spec(spark, small):
    assert_same_rows(
        queries.exact_copies(spark, small), run_spec(small, queries.exact_copies)
    )
