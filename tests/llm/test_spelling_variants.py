"""Tests for spelling variant grouping against brute-force enumeration of single-character edits. The misspellings are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from survey_lake.llm import queries
from survey_lake.llm.spelling_variants import count_words, group_variants, extract_words
from tests.compare import assert_same_rows, frame, records
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, read_exported_rows


def brute_force(counts, ratio=2):
    letters = ["", *set("".join(counts))]
    neighbours = {}
    preferred_forms = {}
    for word, n in counts.items():
        positions = range(len(word) + 1)
        edits = {
            word[:pos] + letter + word[pos + n_deleted :]
            for pos in positions
            for n_deleted in (0, 1)
            for letter in letters
        }
        neighbours[word] = {edit for edit in edits if edit in counts} - {word}
        most_frequent = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        preferred_forms[word] = (
            most_frequent
            if most_frequent and counts[most_frequent] >= ratio * n
            else None
        )

    def find_root(word):
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return [
        {
            "word": w,
            "form": preferred_forms[w],
            "root": find_root(w),
            "n": n,
            "n_near": len(neighbours[w]),
            "form_n": counts.get(preferred_forms[w]),
        }
        for w, n in counts.items()
    ]


def make_vocabulary_df(spark, rows):
    df = frame(
        spark, [{"word": word, "n": n} for word, n in rows], "word string, n long"
    )
    return df.withColumns(
        {name: F.lit("clash") for name in ("id", "form", "root", "prefix")}
    )


@pytest.mark.parametrize(
    ("letters", "ratio", "stretch"),
    [("ab", 2, 64), ("a$é𝒳", 3, 64), ("ab", 2, 3), ("abc", 2, 1)],
)
def test_neighbours_forms_and_roots_match_brute_force(spark, letters, ratio, stretch):
    rng = random.Random(stretch)
    counts = {
        "".join(rng.choices(letters, k=rng.randrange(1, 11))): 2 ** rng.randrange(12)
        for _ in range(900)
    }
    result_df = group_variants(
        make_vocabulary_df(spark, counts.items()), ratio, stretch
    )
    assert_same_rows(result_df, brute_force(counts, ratio))


def test_handles_max_depth_chain_edge_case_rows_and_very_long_words(spark):
    long_word = "".join(random.Random(1).choices("xyz", k=20_000))
    chain = [("a" * (1 + step), 2**step) for step in range(63)]
    long_variants = [
        (long_word, 9),
        (long_word[1:], 1),
        (f"{long_word[:9999]}é{long_word[10_000:]}", 4),
        (f"{long_word}z", 5),
    ]
    edge_cases = [
        (None, 5),
        ("", 5),
        ("bbb", None),
        ("bbb", 0),
        ("bcd", 1),
        ("bcd", 1),
        ("bce", 1),
    ]
    rows_by_word = {
        row["word"]: row
        for row in records(
            group_variants(
                make_vocabulary_df(spark, chain + long_variants + edge_cases)
            )
        )
    }
    assert len(rows_by_word) == 69 and {
        rows_by_word[word]["root"] for word, _ in chain
    } == {"a" * 63}
    assert [
        (rows_by_word[w]["n_near"], rows_by_word[w]["form_n"]) for w, _ in long_variants
    ] == [(3, None), (1, 9), (1, 9), (1, None)]
    assert (rows_by_word["bce"]["form"], rows_by_word["bce"]["form_n"]) == ("bcd", 2)


def test_counts_words_across_full_texts(spark):
    rows = [
        (1, "Élan ÉLAN élan a×b"),
        (1, "Élan"),
        (None, "ab1cde_Fgh"),
        (2, "long " * 200_000),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    word_counts = records(
        count_words(extract_words(documents(spark, rows)), min_length=3, min_count=1)
    )
    singleton_counts = dict.fromkeys(
        ["élan", "a×b", "cde", "fgh", "tab", "and", "return"], 1
    )
    assert {row["word"]: row["n"] for row in word_counts} == {
        "Élan": 3,
        "long": 200_000,
    } | singleton_counts


def test_handles_empty_input(spark):
    assert group_variants(count_words(extract_words(documents(spark, [])))).count() == 0


def test_matches_brute_force_on_exported_documents(spark, small):
    corpus_text = " ".join(
        ascii_lower(row["text"]) for row in read_exported_rows(small, "documents")
    )
    counts = Counter(re.findall("[a-zÀ-ÿ]{5,}", corpus_text))
    assert_same_rows(
        queries.word_variants(spark, small),
        brute_force({w: n for w, n in counts.items() if n >= 3}),
    )
