"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from survey_lake.llm import line_dedup, queries
from survey_lake.llm.line_dedup import deduplicate_lines, remove_similar_lines
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    read_exported_rows,
    assign_random_ids,
    generate_text,
)


def get_token_set(line):
    return set(re.findall(r"[^ \t\r]+", line.lower()))


def brute_force(rows, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_by_size, results = defaultdict(list), []
    for doc_id, text in sorted(rows):
        kept_lines = []
        for line in (text or "").split("\n"):
            tokens = get_token_set(line)
            sizes = (
                range(
                    len(tokens) * numerator // denominator,
                    len(tokens) * denominator // numerator + 1,
                )
                if tokens
                else ()
            )
            candidates = (other for size in sizes for other in seen_by_size[size])
            if not any(
                len(tokens & other) * (numerator + denominator)
                >= numerator * (len(tokens) + len(other))
                for other in candidates
            ):
                kept_lines.append(line)
            seen_by_size[len(tokens)].append(tokens)
        n_lines = 0 if text is None else text.count("\n") + 1
        deduped_text = None if text is None else "\n".join(kept_lines)
        results.append(
            {
                "doc_id": doc_id,
                "text": deduped_text,
                "n_lines": n_lines,
                "n_removed": max(n_lines - len(kept_lines), 0),
            }
        )
    return results


@pytest.mark.parametrize(
    ("similarity", "block_size"), [(0.8, 4096), (0.8, 3), (0.5, 20), (1.0, 4096)]
)
def test_removes_exactly_the_lines_similar_to_earlier_ones(
    spark, similarity, block_size
):
    rng = random.Random(similarity)
    originals = [generate_text(rng, rng.randrange(1, 40), 60) for _ in range(60)]
    lines = [
        *originals,
        *originals[:10],
        *[text.title() for text in originals[:10]],
        "",
        " ",
        "\r",
    ]
    lines += [
        apply_random_edits(rng, rng.choice(originals), rng.randrange(1, 4))
        for _ in range(400)
    ]
    # Add a near-duplicate cluster large enough to cause skew, plus nested token sets.
    base_line = generate_text(rng, 25, 10**4)
    lines += [
        apply_random_edits(rng, base_line, rng.randrange(1, 5)) for _ in range(400)
    ]
    lines += [
        " ".join(f"n{i}" for i in range(size))
        for size in (4, 5, 8, 10, 13, 79, 100, 125)
    ]
    rng.shuffle(lines)
    rows = assign_random_ids(
        rng,
        [
            *["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)],
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ],
    )
    result_df = deduplicate_lines(
        documents(spark, rows), similarity, block_size=block_size
    )
    assert_same_rows(result_df, brute_force(rows, similarity))


def test_matches_lines_across_blocks_with_small_vocabulary(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(18)]
    lines = [" ".join(rng.sample(words, rng.randrange(6, 14))) for _ in range(1500)]
    rows = assign_random_ids(
        rng, ["\n".join(lines[i : i + 10]) for i in range(0, len(lines), 10)]
    )
    expected = brute_force(rows, 0.8)
    assert 100 < sum(row["n_removed"] for row in expected) < 1000
    assert_same_rows(deduplicate_lines(documents(spark, rows), block_size=50), expected)


def test_matches_long_lines_whose_rarest_tokens_all_differ(spark):
    rng, lines = random.Random(1), []
    for size in (54, 60, 63, 108, 120, 180, 450):
        shared_words = [f"s{size}-{i}" for i in range(size)]
        for n_shared in (size * 8 // 9 - 1, size * 8 // 9, -(-size * 8 // 9)):
            unique_words = [
                [f"o{rng.random()}" for _ in range(size - n_shared)] for _ in range(2)
            ]
            lines += [
                " ".join(
                    [f"{word}-{len(lines)}" for word in shared_words[:n_shared]] + words
                )
                for words in unique_words
            ]
        lines += [
            " ".join(shared_words),
            " ".join(shared_words[: -(-size * 4 // 5)]),
            " ".join(shared_words[size // 5 + 1 :]),
        ]
    rows = assign_random_ids(rng, lines)
    expected = brute_force(rows, 0.8)
    assert sum(row["n_removed"] for row in expected) >= 14
    assert_same_rows(deduplicate_lines(documents(spark, rows)), expected)


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_hash", lambda token: F.xxhash64(F.length(token)))
    rows = [(1, "a bb ccc"), (2, "x yy zzz"), (3, "ZZZ yy x")]
    assert_same_rows(deduplicate_lines(documents(spark, rows)), brute_force(rows, 0.8))


def test_handles_duplicate_rows_null_ids_and_very_long_texts(spark):
    rng = random.Random(1)
    long_line = generate_text(rng, 50_000, 10**6)
    many_lines = "\n".join(f"line{i}" for i in range(30_000))
    rows = [(1, "a b\n\nb a"), (1, "a b\n\nb a"), (None, "a b")]
    rows += [
        (2, long_line),
        (3, f"{long_line} more\n{many_lines}"),
        (4, f"{many_lines}\nend"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = remove_similar_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = [(row["doc_id"], row["text"]) for row in records(deduped_df)]
    expected = [
        (1, "a b\n"),
        (1, "a b\n"),
        (None, "a b"),
        (2, long_line),
        (3, many_lines),
        (4, "end"),
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_handles_empty_input(spark):
    assert remove_similar_lines(documents(spark, [])).count() == 0


def test_matches_brute_force_on_exported_documents(spark, small):
    rows = [
        (row["doc_id"], row["text"]) for row in read_exported_rows(small, "documents")
    ]
    assert_same_rows(queries.distinct_lines(spark, small), brute_force(rows, 0.8))
