"""Tests for sequence packing, using exact round trips and a brute-force search over bucket boundaries."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from survey_lake.llm import queries
from survey_lake.llm.length_buckets import (
    Vocabulary,
    collate_batches,
    find_optimal_boundaries,
    pack_sequences,
    tokenize,
)
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_exported_rows,
    assign_random_ids,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def encoding(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def padded_size(lengths, counts, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in zip(lengths, counts)
    )


def tokens_by_document(sequences, vocabulary):
    tokens = defaultdict(list)
    for row in sorted(sequences, key=lambda row: row["part"]):
        tokens[row["doc_id"]] += np.frombuffer(row["tokens"], vocabulary.dtype).tolist()
    return tokens


@pytest.mark.parametrize("seed", range(30))
def test_bucket_boundaries_minimize_padding(seed):
    rng = random.Random(seed)
    lengths = sorted(rng.sample(range(1, 60), rng.randrange(1, 10)))
    counts = [rng.choice([1, 3, 100]) for _ in lengths]
    n_buckets = rng.randrange(1, 6)
    boundaries = find_optimal_boundaries(np.array(lengths), np.array(counts), n_buckets)
    candidates = [
        [*inner, lengths[-1]]
        for size in range(n_buckets)
        for inner in combinations(lengths[:-1], size)
    ]
    assert boundaries in candidates
    assert padded_size(lengths, counts, boundaries) == min(
        padded_size(lengths, counts, candidate) for candidate in candidates
    )


def test_batches_fill_token_budget_and_preserve_all_tokens(spark, vocabulary, encoding):
    rng = random.Random(1)
    texts = [
        *[generate_text(rng, rng.randrange(1, 60)) for _ in range(300)],
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(rng, 60_000),
    ]
    rows = assign_random_ids(rng, texts)
    packed_df = pack_sequences(
        documents(spark, rows), vocabulary, max_length=64, n_buckets=4, token_budget=256
    )
    sequences = records(packed_df)
    expected = {
        doc_id: [*encoding.encode_ordinary(text), vocabulary.end_of_text]
        for doc_id, text in rows
        if text
    }
    assert tokens_by_document(sequences, vocabulary) == expected

    batches = records(collate_batches(packed_df, vocabulary).orderBy("batch_id"))
    assert [batch["batch_id"] for batch in batches] == list(range(len(batches)))
    partial_batch_counts = Counter(
        batch["padded_length"]
        for batch in batches
        if len(batch["rows"]) != 256 // batch["padded_length"]
    )
    assert max(partial_batch_counts.values()) == 1
    boundaries = sorted({batch["padded_length"] for batch in batches})
    assert len(boundaries) == 4
    for batch in batches:
        matrix = np.frombuffer(b"".join(batch["rows"]), vocabulary.dtype).reshape(
            -1, batch["padded_length"]
        )
        assert matrix.size <= 256 and len(matrix) == len(batch["doc_ids"])
        for token_ids, length in zip(matrix, batch["lengths"]):
            assert (token_ids[length:] == vocabulary.end_of_text).all()
            assert batch["padded_length"] == min(
                boundary for boundary in boundaries if boundary >= length
            )

    assert_same_rows(
        pack_sequences(
            documents(spark, rows[::-1]).coalesce(1), vocabulary, 64, 4, 256
        ),
        sequences,
    )


def test_handles_duplicate_rows_null_ids_and_very_long_word(
    spark, vocabulary, encoding
):
    sequences = records(
        pack_sequences(
            documents(spark, [(1, "a"), (1, "a"), (None, "b"), (2, "z" * 300_000)]),
            vocabulary,
        )
    )
    assert len({(row["batch_id"], row["slot"]) for row in sequences}) == len(sequences)
    tokens = tokens_by_document(sequences, vocabulary)
    assert (len(tokens[1]), len(tokens[None]), encoding.decode(tokens[2][:-1])) == (
        4,
        2,
        "z" * 300_000,
    )


def test_splitting_long_texts_preserves_token_ids(spark, vocabulary, encoding):
    texts = [
        "information\n" * 1000,
        "It's  12 é\n\n  x!?" * 20_000,
        "z" * 300_001,
        " " * 1_200_000 + "a",
    ]
    tokens = tokens_by_document(
        records(tokenize(documents(spark, [*enumerate(texts)]), vocabulary, 999)),
        vocabulary,
    )
    assert [tokens[doc_id][:-1] for doc_id in range(3)] == list(
        map(encoding.encode_ordinary, texts[:3])
    )
    assert tokens[3][:-1] == encoding.encode_ordinary(
        " "
    ) * 1_199_999 + encoding.encode_ordinary(" a")


def test_handles_empty_input(spark, vocabulary):
    assert pack_sequences(documents(spark, [(1, None)]), vocabulary).count() == 0
    assert pack_sequences(documents(spark, []), vocabulary).count() == 0


def test_exported_documents_round_trip_with_low_padding(
    spark, small, vocabulary, encoding
):
    sequences = records(queries.packed_sequences(spark, small))
    decoded_texts = {
        doc_id: encoding.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_document(sequences, vocabulary).items()
    }
    assert decoded_texts == {
        row["doc_id"]: row["text"] for row in read_exported_rows(small, "documents")
    }
    assert sum(row["n_tokens"] for row in sequences) > 0.9 * sum(
        row["padded_length"] for row in sequences
    )
