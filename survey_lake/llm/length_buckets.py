"""Length bucketing: pack tokenized documents into batches of similar length to minimize padding.

Every sequence is padded to its bucket's length. Bucket boundaries are chosen by dynamic programming over
the sequence length histogram, which has at most ``max_length`` entries regardless of corpus size.
The sequences in each bucket are then shuffled and assigned to batches that fill a token budget.
"""

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from survey_lake.llm.scratch import Scratch
from survey_lake.llm.texts import pieces
from survey_lake.operators.ordered import scan_groups, sum_before

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that the public byte-level BPE vocabularies apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine fails on a word or whitespace run of a million characters, so texts above this
# threshold are pre-tokenized in Python.
_LONG_TEXT_THRESHOLD = 1 << 18
_SHARD_TOKENS = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """Merge ranks of a byte-level BPE vocabulary. The next unused id is both the end-of-text and padding token."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` file, by default from ``TOKENIZER_DIR``. The file is only needed on the driver."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    @property
    def end_of_text(self) -> int:
        """The end-of-text token id, one greater than the highest rank."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """The storage dtype of token ids. Pass it to ``numpy.frombuffer`` to read them back."""
        return np.dtype("<u2" if self.end_of_text < 1 << 16 else "<u4")


def _build_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def tokenize(docs: DataFrame, vocabulary: Vocabulary, max_length: int) -> DataFrame:
    """Tokenize each text, append the end-of-text token and split into sequences of at most ``max_length`` tokens.

    Returns one row per sequence with ``doc_id``, ``part``, ``n_tokens`` and ``tokens``.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern
    dtype = vocabulary.dtype
    eot = np.array([vocabulary.end_of_text], np.uint32)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, word_encoding = _build_encoding(broadcast_ranks.value, pattern), None
        for chunk in (
            batch[rows] for batch in batches for rows in pieces(batch["text"])
        ):
            sequences = []
            for row, text in enumerate(chunk["text"].to_pylist()):
                if len(text) <= _LONG_TEXT_THRESHOLD:
                    ids = encoding.encode_to_numpy(text, disallowed_special=())
                else:
                    word_encoding = word_encoding or _build_encoding(
                        broadcast_ranks.value, "(?s).+"
                    )
                    word_tokens = (
                        word_encoding.encode_ordinary(word[0])
                        for word in regex.finditer(pattern, text)
                    )
                    ids = np.fromiter(chain.from_iterable(word_tokens), np.uint32)
                ids = np.concatenate([ids, eot]).astype(dtype)
                part_offsets = enumerate(range(0, len(ids), max_length))
                sequences += [
                    (row, part, ids[start : start + max_length])
                    for part, start in part_offsets
                ]
            rows, parts, tokens = zip(*sequences)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(pa.array(rows)),
                    "part": pa.array(parts, pa.int32()),
                    "n_tokens": pa.array(map(len, tokens), pa.int32()),
                    "tokens": [ids.tobytes() for ids in tokens],
                }
            )

    texts = docs.where("text != ''").select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        encode_batches, "doc_id long, part int, n_tokens int, tokens binary"
    )


def find_optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> list[int]:
    """Choose up to ``n_buckets`` bucket upper bounds from the ascending ``lengths`` to minimize total padding."""
    cum_counts = np.concatenate([[0], np.cumsum(counts)])
    # costs[j] is the minimum token count, including padding, for the sequences of the first j lengths.
    costs = cum_counts * np.concatenate([[0], lengths])
    backpointers = []
    for _ in range(n_buckets - 1):
        prev_costs = costs
        costs = costs.copy()
        last_start = np.zeros(len(cum_counts), int)
        for end in range(1, len(cum_counts)):
            totals = (
                prev_costs[:end]
                + (cum_counts[end] - cum_counts[:end]) * lengths[end - 1]
            )
            last_start[end], costs[end] = totals.argmin(), totals.min()
        backpointers.append(last_start)
    ends = [len(lengths)]
    for last_start in reversed(backpointers):
        ends.append(last_start[ends[-1]])
    return sorted(int(lengths[end - 1]) for end in ends if end)


def pack_sequences(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 32_768,
) -> DataFrame:
    """Tokenize documents and assign each sequence a ``bucket``, ``padded_length``, ``batch_id`` and batch ``slot``.

    Each batch holds as many padded sequences from one bucket as fit in ``token_budget``; only a bucket's last
    batch may be partial. Batch ids are consecutive from 0, and the result is independent of partitioning.
    No tokens are dropped. Null or empty texts produce no sequences, and duplicate rows are packed separately.
    A very long text is tokenized in full by a single task. Empty input produces no batches.
    """
    if not (n_buckets >= 1 and 1 <= max_length <= token_budget):
        raise ValueError(
            "there must be a bucket, and token_budget must hold one sequence of max_length"
        )
    with Scratch(docs.sparkSession, "batches") as scratch:
        shuffle_key = F.xxhash64("doc_id", "part", "tokens").alias("draw")
        sequences = scratch.table(
            tokenize(docs, vocabulary, max_length).select("*", shuffle_key)
        )
        histogram = sequences.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
        lengths = histogram["n_tokens"].to_numpy()
        counts = histogram["count"].to_numpy()
        boundaries = np.array(
            find_optimal_boundaries(lengths, counts, n_buckets) or [max_length]
        )
        bucket_sizes = np.zeros(len(boundaries), np.int64)
        np.add.at(bucket_sizes, np.searchsorted(boundaries, lengths), counts)
        batch_sizes = token_budget // boundaries
        n_batches = -(-bucket_sizes // batch_sizes)

        def lookup_by_bucket(values: np.ndarray) -> Column:
            return F.array(*[F.lit(int(value)).cast("long") for value in values])[
                F.col("bucket")
            ]

        # One bucket may hold most of the corpus. To avoid skew, number rows per shard and add the shard's offset.
        bucket = sum(
            (F.col("n_tokens") > int(boundary)).cast("int") for boundary in boundaries
        )
        shard = F.pmod(
            "draw", lookup_by_bucket(bucket_sizes * boundaries // _SHARD_TOKENS + 1)
        )
        sharded = sequences.withColumn("bucket", bucket).withColumn("shard", shard)
        shard_counts = sharded.groupBy("bucket", "shard").count()
        shard_offsets = scan_groups(
            shard_counts, ["bucket"], ["shard"], start=sum_before("count")
        )
        shard_window = Window.partitionBy("bucket", "shard").orderBy(
            "draw", "doc_id", "part"
        )
        indexed = sharded.join(shard_offsets, ["bucket", "shard"]).withColumns(
            {
                "place": F.col("start") + F.row_number().over(shard_window) - 1,
                "capacity": lookup_by_bucket(batch_sizes),
            }
        )
        return scratch.result(
            indexed.select(
                (
                    lookup_by_bucket(np.cumsum(n_batches) - n_batches)
                    + F.expr("place div capacity")
                ).alias("batch_id"),
                (F.col("place") % F.col("capacity")).cast("int").alias("slot"),
                "bucket",
                lookup_by_bucket(boundaries).cast("int").alias("padded_length"),
                *sequences.drop("draw").columns,
            )
        )


def collate_batches(packed: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Collate packed sequences into one row per ``batch_id``.

    Each row has the ``padded_length`` and arrays of ``doc_ids``, ``lengths`` and padded ``rows``, ordered by slot.
    """
    pad_bytes = np.array(vocabulary.end_of_text, vocabulary.dtype).tobytes()
    padded = F.rpad(
        "tokens", F.col("padded_length") * len(pad_bytes), F.lit(pad_bytes)
    ).alias("tokens")
    slots = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded))
    ).alias("slots")
    return (
        packed.groupBy("batch_id", "padded_length")
        .agg(slots)
        .select(
            "batch_id",
            "padded_length",
            "slots.doc_id",
            "slots.n_tokens",
            "slots.tokens",
        )
        .toDF("batch_id", "padded_length", "doc_ids", "lengths", "rows")
    )
