"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest

from survey_lake.llm import queries
from survey_lake.llm.multikey_sort import multikey_quicksort
from survey_lake.llm.suffix_dedup import remove_repeated_substrings
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    read_exported_rows,
    assign_random_ids,
    generate_text,
)


def brute_force(rows, length):
    seen_windows, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen_windows:
                removed_mask[start : start + length] = b"\1" * length
            seen_windows.add(data[start : start + length])
        runs = [
            (is_removed, list(offsets))
            for is_removed, offsets in groupby(
                range(len(data)), removed_mask.__getitem__
            )
        ]
        spans = [
            {"start": offsets[0], "end": offsets[-1] + 1}
            for is_removed, offsets in runs
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results += [
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "n_removed": sum(removed_mask),
                "spans": spans,
                "kept": kept_bytes,
            }
        ]
    return results


@pytest.mark.parametrize("n_rows", [0, 1, 2, 500])
def test_multikey_quicksort_sorts_lexicographically(n_rows):
    keys = np.random.default_rng(n_rows).choice(
        np.array([0, 255], np.uint8), (n_rows, 24), p=[0.9, 0.1]
    )
    assert [bytes(row) for row in keys[multikey_quicksort(keys)]] == sorted(
        map(bytes, keys)
    )


@pytest.mark.parametrize(
    ("length", "bucket_size"), [(100, 100_000), (100, 60), (24, 150), (8, 400)]
)
def test_removes_exactly_the_repeated_bytes(spark, length, bucket_size):
    rng = random.Random(length + bucket_size)
    originals = [generate_text(rng, rng.randrange(5, 120)) for _ in range(20)]
    texts = [
        *originals,
        *originals[:3] * 3,
        *[apply_random_edits(rng, rng.choice(originals), 2) for _ in range(20)],
        *EDGE_CASE_TEXTS,
    ]
    # Add passages near the minimum match length, with suffixes frequent enough to span multiple buckets.
    passage = "".join(rng.choices("abcdefgh", k=length + 1))
    texts += [
        f"{rng.choice('xyz')}{passage[rng.randrange(4) :]}{generate_text(rng, 8)}"
        for _ in range(60)
    ]
    texts += [
        "a" * 400,
        "ab" * 150,
        "\0" * length,
        "\0" * (length + 1),
        "é" * 130,
        passage[:50],
        passage[50:],
    ]
    texts += ["".join(rng.choices("ab", [12, 1], k=300)) for _ in range(4)]
    rows = assign_random_ids(rng, texts)
    assert_same_rows(
        remove_repeated_substrings(documents(spark, rows), length, bucket_size),
        brute_force(rows, length),
    )


def test_handles_duplicate_rows_null_ids_and_very_long_text(spark):
    rng = random.Random(1)
    text = generate_text(rng, 60)
    long_text = generate_text(rng, 150_000, 10**6)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, text),
        (3, long_text + long_text),
        (4, text),
        (4, "other"),
    ]
    actual = [
        (row["doc_id"], row["kept"].decode())
        for row in records(remove_repeated_substrings(documents(spark, rows)))
    ]
    assert sorted(actual, key=repr) == sorted(
        [*rows[:3], (2, ""), (3, long_text), (4, ""), (4, "other")], key=repr
    )


def test_handles_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0


def test_matches_brute_force_on_exported_documents(spark, small):
    expected = [
        {
            **{name: row[name] for name in ("doc_id", "n_bytes", "n_removed")},
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force(
            [
                (row["doc_id"], row["text"])
                for row in read_exported_rows(small, "documents")
            ],
            100,
        )
    ]
    assert_same_rows(queries.repeated_passages(spark, small), expected)
