"""Exact substring deduplication with a distributed sparse suffix array.

A *window* is a substring of ``length`` bytes. Sorting every suffix would shuffle about 100x the corpus
size, so only the suffixes at *anchors* are sorted. A window's anchor depends only on its content (the
position of its minimum hash, as in winnowing), so equal windows share it and no duplicate is missed.

1. Filter out anchors whose prefix is unique in the corpus.
2. Range-partition the remaining anchors, with their surrounding bytes, on sampled boundaries.
3. In each bucket, sort the suffixes and the reversed preceding bytes with multikey quicksort. Two windows
   are equal if the longest common prefixes (LCPs) in the two sort orders together cover them.
4. Compare windows that may have a duplicate in an adjacent bucket across the bucket boundaries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survey_lake.llm.expressions import text_version_hash
from survey_lake.llm.multikey_sort import ranks_and_common_prefixes
from survey_lake.llm.scratch import Scratch
from survey_lake.llm.texts import (
    Texts,
    WordSpans,
    range_coverage_mask,
    to_list_array,
    sizes_to_offsets,
    offsets_to_group_ids,
    make_text_udf,
    pieces,
    positions_within_groups,
    runs,
    to_span_list_array,
    sum_by_group,
)
from survey_lake.operators.joins import with_group_aggregates

_SUFFIXES_SCHEMA = (
    "suffix binary, before binary, doc_id long, version long, anchor long"
)
_MATCHES_SCHEMA = "doc_id long, version long, start long, end long, undecided binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"


@dataclass(frozen=True)
class _Anchors:
    """Sorted anchor positions, the first and last window start that selects each anchor, and per-text offsets."""

    places: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, length: int) -> "_Anchors":
        # Pack the hash into the high 32 bits and the position into the low 32, so the leftmost position wins ties.
        min_keys = texts.numbers(8) * np.uint64(0x9E3779B97F4A7C15)
        min_keys &= np.uint64(0xFFFFFFFF00000000)
        min_keys |= np.arange(len(min_keys), dtype=np.uint64)
        n_covered = 1
        n_candidates = length - _min_suffix_length(length) + 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            n_covered = n_covered + step

        n_windows = np.maximum(np.diff(texts.offsets) - length + 1, 0)
        starts = texts.offsets[:-1][n_windows > 0]
        ends = (texts.offsets[:-1] + n_windows)[n_windows > 0]
        change_points = np.flatnonzero(min_keys[1:] != min_keys[:-1]) + 1
        boundaries = np.unique(np.concatenate([starts, ends, change_points]))
        is_valid = np.searchsorted(starts, boundaries[:-1], "right") > np.searchsorted(
            ends, boundaries[:-1], "right"
        )
        first_starts = boundaries[:-1][is_valid]
        last_starts = boundaries[1:][is_valid] - 1
        positions = (min_keys[first_starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        return cls(
            positions,
            first_starts,
            last_starts,
            np.searchsorted(first_starts, texts.offsets),
        )


def _min_suffix_length(length: int) -> int:
    """Return the minimum number of bytes from an anchor to the end of its window."""
    return max(8, length // 3)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, bucket_size: int = 100_000
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_removed``, removed ``spans`` and remaining bytes (``kept``).

    Texts are processed as UTF-8 bytes, with null treated as empty. A byte is removed if it is part of a
    substring of ``length`` bytes that also occurs earlier: in a document with a smaller id, or at a smaller
    offset in the same document. Matches are computed on the original input, may overlap, and never cross
    document boundaries. Removing a span may split a multi-byte character.

    Duplicate rows count as one document and all get the same result; different texts with the same id are
    ordered by hash. Rows with a null id are excluded from matching and keep all their bytes. Each task sorts
    about ``bucket_size`` suffixes. A very long text is processed by a single task, which needs tens of times
    the text's size in memory. Empty input returns no rows.
    """
    if length < 8:
        raise ValueError("length must be at least 8")
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), text_version_hash(), "text")
    with Scratch(spark, "repeats") as scratch:
        with Scratch(spark, "anchors") as anchor_scratch:
            candidates = scratch.table(
                _find_repeated_anchors(
                    anchor_scratch, docs.where("doc_id IS NOT NULL"), length
                )
            )
        candidate_docs = docs.join(candidates, "doc_id")
        suffixes = scratch.table(
            candidate_docs.mapInArrow(
                partial(_extract_suffixes, length=length), _SUFFIXES_SCHEMA
            )
        )
        n_buckets = max(
            math.ceil(suffixes.count() / bucket_size),
            spark.sparkContext.defaultParallelism,
        )
        # Partition on all columns so that identical suffixes also spread across buckets, avoiding skew.
        buckets = suffixes.repartitionByRange(n_buckets, *suffixes.columns)
        matches = scratch.table(
            buckets.mapInArrow(partial(_search_bucket, length=length), _MATCHES_SCHEMA)
        )
        duplicates = matches.where("undecided IS NULL").unionByName(
            _find_cross_bucket_repeats(matches)
        )
        spans = scratch.result(
            duplicates.groupBy("doc_id", "version").agg(
                F.collect_list(F.struct("start", "end")).alias("spans")
            )
        )
    result_col = make_text_udf(_remove_spans, _RESULT_SCHEMA)("text", "spans").alias(
        "cut"
    )
    return (
        docs.join(spans, ["doc_id", "version"], "left")
        .select("doc_id", result_col)
        .select("doc_id", "cut.*")
    )


def _find_repeated_anchors(scratch: Scratch, docs: DataFrame, length: int) -> DataFrame:
    """Return, per ``doc_id``, the indices (``numbers``) of the anchors whose prefix hash occurs more than once."""

    def hash_prefixes(texts: pa.Array) -> dict[str, object]:
        texts = Texts.of(texts)
        anchors = _Anchors.of(texts, length)
        hashes = texts.hashes(
            WordSpans(
                anchors.places,
                anchors.places + _min_suffix_length(length),
                anchors.offsets,
            )
        )
        return {"hashes": to_list_array(anchors.offsets, hashes.view(np.int64))}

    hashed = scratch.table(
        docs.select(
            "doc_id",
            make_text_udf(hash_prefixes, "hashes array<long>")("text").alias("leads"),
        )
    )
    anchors = hashed.select(
        "doc_id", F.posexplode("leads.hashes").alias("number", "hash")
    )
    repeated = scratch.table(
        anchors.groupBy("hash").count().where("count > 1").select("hash")
    )
    return (
        anchors.join(repeated, "hash", "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set("number").alias("numbers"))
    )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of each candidate anchor's windows: its ``suffix``, and the bytes ``before`` it, reversed."""
    for chunk in (batch[rows] for batch in batches for rows in pieces(batch["text"])):
        texts = Texts.of(chunk["text"])
        anchors = _Anchors.of(texts, length)
        data = np.frombuffer(texts.data, np.uint8)
        rows = np.repeat(
            np.arange(len(texts)), chunk["numbers"].value_lengths().to_numpy()
        )
        anchor_indices = anchors.offsets[rows] + chunk["numbers"].flatten().to_numpy()
        in_bounds = anchor_indices < anchors.offsets[rows + 1]
        rows, anchor_indices = rows[in_bounds], anchor_indices[in_bounds]
        positions = anchors.places[anchor_indices]
        yield pa.record_batch(
            {
                "suffix": _gather_byte_slices(
                    data, positions, anchors.lasts[anchor_indices] + length - positions
                ),
                "before": _gather_byte_slices(
                    data,
                    positions - 1,
                    positions - anchors.firsts[anchor_indices],
                    step=-1,
                ),
                "doc_id": chunk["doc_id"].take(rows),
                "version": chunk["version"].take(rows),
                "anchor": positions - texts.offsets[rows],
            }
        )


def _gather_byte_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, step: int = 1
) -> pa.Array:
    """Gather slices of the given sizes into a binary array, reading forwards or backwards from each start."""
    return _to_binary_array(
        sizes_to_offsets(sizes),
        data[np.repeat(starts, sizes) + step * positions_within_groups(sizes)],
    )


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and a contiguous data buffer."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _to_padded_matrix(
    values: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values as matrix rows zero-padded to at least ``width`` bytes, and their original lengths."""
    texts = Texts.of(values.combine_chunks())
    sizes = np.diff(texts.offsets)
    matrix = np.zeros((len(texts), width // 8 * 8 + 8), np.uint8)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.frombuffer(
        texts.data, np.uint8
    )
    return matrix, sizes


def _search_bucket(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within a bucket, and the ``undecided`` windows that may match another bucket."""
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    key_columns = ["doc_id", "version", "anchor"]
    bucket = pa.Table.from_batches(batches).sort_by(
        [(name, "ascending") for name in key_columns]
    )
    keys = np.column_stack([bucket[name].to_numpy() for name in key_columns])
    is_distinct = np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)])
    bucket, (doc_ids, versions, anchors) = (
        bucket.filter(is_distinct),
        keys[is_distinct].T,
    )

    def build_matches(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, undecided: pa.Array
    ) -> pa.RecordBatch:
        names = ["doc_id", "version", "start", "end", "undecided"]
        return pa.record_batch(
            [doc_ids[rows], versions[rows], starts, ends, undecided], names
        )

    max_shift = length - _min_suffix_length(length)
    (after, n_after), (before, n_before) = _to_padded_matrix(
        bucket["suffix"], length
    ), _to_padded_matrix(bucket["before"], max_shift)
    (after_rank, after_lcp), (before_rank, before_lcp) = map(
        ranks_and_common_prefixes, (after, before)
    )
    # An anchor's windows all overlap, so the min and max shift of its duplicates determine the covered span.
    min_dup_shift = np.full(len(bucket), length)
    max_dup_shift = np.full(len(bucket), -1)
    for shift in range(max_shift + 1):
        rows = np.flatnonzero((n_before >= shift) & (n_after >= length - shift))
        group_ids = np.cumsum(after_lcp < length - shift)
        after_group = group_ids[after_rank[rows]]
        before_group = np.cumsum(before_lcp < shift)[before_rank[rows]]
        is_first = np.zeros(len(rows), bool)
        is_first[
            np.unique(
                after_group * (len(bucket) + 1) + before_group, return_index=True
            )[1]
        ] = True
        dup_rows = rows[~is_first]
        min_dup_shift[dup_rows], max_dup_shift[dup_rows] = (
            np.minimum(min_dup_shift[dup_rows], shift),
            shift,
        )

        # Only the first and last suffix groups can extend into another bucket.
        boundary_rows = rows[
            is_first & ((after_group == group_ids[0]) | (after_group == group_ids[-1]))
        ]
        if len(boundary_rows):
            windows = np.hstack(
                [
                    before[boundary_rows, :shift][:, ::-1],
                    after[boundary_rows, : length - shift],
                ]
            )
            starts = anchors[boundary_rows] - shift
            yield build_matches(
                boundary_rows,
                starts,
                starts + length,
                _to_binary_array(
                    np.arange(len(boundary_rows) + 1) * length, windows.ravel()
                ),
            )
    rows = np.flatnonzero(max_dup_shift >= 0)
    starts, ends = (
        anchors[rows] - max_dup_shift[rows],
        anchors[rows] - min_dup_shift[rows] + length,
    )
    yield build_matches(rows, starts, ends, pa.nulls(len(rows), pa.binary()))


def _find_cross_bucket_repeats(matches: DataFrame) -> DataFrame:
    """Return the ``undecided`` windows that are not the first occurrence of their content."""
    position = F.struct("doc_id", "version", "start")
    with_earliest = with_group_aggregates(
        matches.where("undecided IS NOT NULL"),
        ["undecided"],
        F.min(position).alias("earliest"),
    )
    return with_earliest.where(position > F.col("earliest")).drop("earliest")


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict[str, object]:
    """Remove the given byte spans, which may overlap, from each text."""
    texts = Texts.of(texts)
    flat_spans = spans.flatten()
    text_starts = np.repeat(
        texts.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    is_removed = range_coverage_mask(
        text_starts + flat_spans.field("start").to_numpy(),
        text_starts + flat_spans.field("end").to_numpy(),
        len(texts.data),
    )
    starts, ends, offsets = runs(is_removed, texts.offsets)
    text_starts = texts.offsets[offsets_to_group_ids(offsets)]
    n_bytes = np.diff(texts.offsets)
    n_removed = sum_by_group(ends - starts, offsets)
    return {
        "n_bytes": n_bytes,
        "n_removed": n_removed,
        "spans": to_span_list_array(offsets, starts - text_starts, ends - text_starts),
        "kept": _to_binary_array(
            sizes_to_offsets(n_bytes - n_removed),
            np.frombuffer(texts.data, np.uint8)[~is_removed],
        ),
    }
