"""Tests for decontamination, using its SQL spec and a synthetic benchmark."""

import random
import re

import numpy as np
import pytest

from survey_lake.llm import decontamination, queries
from survey_lake.llm.decontamination import (
    find_contamination,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from survey_lake.llm.scratch import Scratch
from tests.compare import assert_same_rows, sorted_column_values, frame, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    assign_random_ids,
    generate_text,
    run_spec,
)

TEN_WORDS = "one two three four five six seven eight nine ten"


def make_benchmark_df(spark, rows):
    return frame(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in rows],
        "item_id long, text string",
    )


@pytest.fixture(scope="module")
def awkward_tables(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("leaks")
    items = [
        *[generate_text(rng, rng.randrange(2, 30), 10**4) for _ in range(25)],
        "É",
        None,
        "",
        "?!",
        TEN_WORDS,
        TEN_WORDS,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        TEN_WORDS[:-4],
        "ten " + TEN_WORDS.replace(" ", "_\n").upper(),
    ]
    for _ in range(80):
        leaked_items = [
            apply_random_edits(rng, item, rng.randrange(2))
            for item in rng.sample(items[:25], 2)
        ]
        texts += [" ".join([generate_text(rng, 5), *leaked_items])]
    documents(spark, assign_random_ids(rng, texts)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark = make_benchmark_df(
        spark, [*enumerate(items), (9, items[0]), (9, items[9]), (None, "tab and")]
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.mark.parametrize("tables", ["small", "awkward_tables"])
def test_query_matches_sql_spec(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    expected = run_spec(data_dir, queries.benchmark_overlap)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, data_dir), expected)


def test_hits_match_brute_force_ngram_search(spark, awkward_tables):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    docs, benchmark = (
        queries.read_table(spark, awkward_tables, name)
        for name in ("documents", "benchmark")
    )
    items = [
        (item["item_id"], words)
        for item in records(benchmark)
        if (words := tokenize(item["text"]))
    ]
    ngrams = [
        (item_id, words[start : start + 10])
        for item_id, words in items
        for start in range(max(len(words) - 9, 1))
    ]
    expected = []
    for doc in records(docs):
        words, hit_positions, item_ids = tokenize(doc["text"]), set(), set()
        for item_id, ngram in ngrams:
            for start in (
                start
                for start in range(len(words))
                if words[start : start + len(ngram)] == ngram
            ):
                hit_positions.update(range(start, start + len(ngram)))
                item_ids.add(item_id)
        stats = {
            "n_words": len(words),
            "n_hit": len(hit_positions),
            "item_ids": sorted(map(str, item_ids - {None})),
        }
        expected.append({"doc_id": doc["doc_id"]} | stats)
    assert_same_rows(find_contamination(docs, benchmark).drop("spans"), expected)


def test_multi_pass_result_matches_single_pass(spark, awkward_tables):
    tables = [
        queries.read_table(spark, awkward_tables, name)
        for name in ("documents", "benchmark")
    ]
    assert_same_rows(
        find_contamination(*tables, max_index_bytes=900), find_contamination(*tables)
    )


def test_multi_pass_persists_only_hits_and_handles_duplicate_ids(spark, monkeypatch):
    written_schemas = []
    original_write = Scratch._write
    monkeypatch.setattr(
        Scratch,
        "_write",
        lambda self, df, path: written_schemas.append(df.schema)
        or original_write(self, df, path),
    )
    items = [(item_id, f"item{item_id} leaks") for item_id in range(8)]
    rows = [(1, text) for _, text in items] * 2 + [(None, text) for _, text in items]
    rows += [(1, "clean"), (None, None), (2, " and ".join(text for _, text in items))]
    tables = documents(spark, rows), make_benchmark_df(spark, items)
    assert_same_rows(
        remove_contaminated_spans(*tables, max_index_bytes=30),
        remove_contaminated_spans(*tables),
    )
    assert written_schemas and not any(
        "text" in schema.simpleString() for schema in written_schemas
    )


def test_removes_contaminated_spans_or_documents(spark):
    rows = [
        (1, f"é {TEN_WORDS.title()}, ü {TEN_WORDS}!"),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (None, TEN_WORDS),
    ]
    docs = documents(spark, rows)
    benchmark = make_benchmark_df(spark, [(1, TEN_WORDS)])
    assert (
        remove_contaminated_spans(docs, benchmark).columns
        == remove_contaminated_documents(docs, benchmark).columns
        == docs.columns
    )
    assert sorted_column_values(remove_contaminated_spans(docs, benchmark), "text") == [
        None,
        "",
        "clean",
        "clean",
        "é , ü !",
    ]
    assert sorted_column_values(
        remove_contaminated_documents(docs, benchmark), "doc_id"
    ) == [2, 2, 3]


def test_finds_hit_at_end_of_long_text(spark):
    docs = documents(
        spark, [(1, f"{generate_text(random.Random(1), 400_000)} {TEN_WORDS}")]
    )
    [result] = records(
        find_contamination(docs, make_benchmark_df(spark, [(7, TEN_WORDS)]))
    )
    assert (result["n_words"], result["n_hit"], result["item_ids"]) == (
        400_010,
        10,
        ["7"],
    )


def test_hash_collision_is_not_a_hit(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda hashes, remaining, width: np.zeros_like(hashes),
    )
    docs = documents(spark, [(1, TEN_WORDS), (2, TEN_WORDS.replace("two", "2"))])
    result_df = find_contamination(docs, make_benchmark_df(spark, [(1, TEN_WORDS)]))
    assert [row["n_hit"] for row in records(result_df.orderBy("doc_id"))] == [10, 0]


def test_handles_empty_benchmark_or_documents(spark):
    assert sorted_column_values(
        find_contamination(
            documents(spark, [(1, TEN_WORDS)]), make_benchmark_df(spark, [])
        ),
        "n_hit",
    ) == [0]
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, [(1, TEN_WORDS)])
        ).count()
        == 0
    )
