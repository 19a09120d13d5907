"""Detect and remove benchmark contamination in training documents.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lowercased. A hash index of the benchmark items' word windows (n-grams) is broadcast. Each task hashes every
window of its documents and verifies each hit by comparing the actual words. Documents are not shuffled unless
the benchmark needs several broadcasts, in which case the hits from earlier passes are joined to them once.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from survey_lake.llm.scratch import Scratch
from survey_lake.llm.texts import (
    Texts,
    WordSpans,
    build_byte_mask_table,
    range_coverage_mask,
    offsets_to_group_ids,
    make_text_udf,
    runs,
    to_span_list_array,
    sum_by_group,
    window_hashes,
)

# A broadcast index is about five times the size of its benchmark text.
MAX_INDEX_BYTES = 16 << 20

_WORD_BYTES = build_byte_mask_table(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(0x80, 0x100))
)
_WORD_SEPARATOR_PATTERN = r"[\p{ASCII}&&[^\p{Alnum}]]+"
_RESULT_SCHEMA = "n_words long, n_hit long, spans array<struct<start long, end long>>, item_ids array<string>"
_PREFILTER_BITS = 24


@dataclass(frozen=True)
class _WindowSet:
    """Benchmark windows, sorted by hash. Each is a start and end offset into ``spelled`` and an item index."""

    spelled: bytes
    item_ids: list[str | None]
    widths: list[int]
    hashes: np.ndarray
    windows: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_WindowSet":
        """Build the index from items whose words are separated by single spaces."""
        texts = Texts.of(items["text"].combine_chunks()).lowered()
        words = texts.words(_WORD_BYTES)
        word_hashes = texts.hashes(words)
        remaining_words = words.room()
        item_indices = offsets_to_group_ids(words.offsets)
        widths = np.minimum(np.diff(words.offsets), window)[item_indices]
        hashes = np.zeros(len(remaining_words), np.uint64)
        for width in np.unique(widths):
            mask = widths == width
            hashes[mask] = window_hashes(
                word_hashes[mask], remaining_words[mask], width
            )
        first_words = np.flatnonzero(remaining_words >= widths)
        first_words = first_words[np.argsort(hashes[first_words])]
        windows = np.column_stack(
            [
                words.starts[first_words],
                words.ends[first_words + widths[first_words] - 1],
                item_indices[first_words],
            ]
        )
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes[first_words] >> np.uint64(64 - _PREFILTER_BITS)] = True
        item_ids = items["item_id"].to_pylist()
        widths = np.unique(widths).tolist()
        return cls(
            texts.data,
            item_ids,
            widths,
            hashes[first_words],
            windows.astype(np.uint32),
            np.packbits(prefilter),
        )

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that are in the set. A bitmap prefilter avoids most binary searches."""
        bit_positions = (hashes >> np.uint64(64 - _PREFILTER_BITS)).view(np.int64)
        indices = np.flatnonzero(
            self.sieve[bit_positions >> 3] & (0x80 >> (bit_positions & 7))
        )
        return indices[
            self.hashes.take(np.searchsorted(self.hashes, hashes[indices]), mode="clip")
            == hashes[indices]
        ]

    def holders(self, window_text: bytes, window_hash: np.uint64) -> set[str | None]:
        """Return the ids of the items that contain this exact window."""
        candidates = self.windows[
            np.searchsorted(self.hashes, window_hash) : np.searchsorted(
                self.hashes, window_hash, "right"
            )
        ]
        return {
            self.item_ids[item_index]
            for start, end, item_index in candidates.tolist()
            if self.spelled[start:end] == window_text
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, contaminated ``spans`` and sorted matching ``item_ids``.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window`` consecutive words of an item, or all
    words of a shorter item. A word counts as a hit if it lies within any occurrence of a window. Spans are byte
    ranges of the text. Null text has no words, and duplicate rows each get a result. Items that share an id
    count as one; an item with a null id produces hits but is not listed. A very long text is processed by a
    single task and needs tens of times its size in memory. Empty ``docs`` returns no rows, and an empty
    benchmark matches nothing.

    About ``max_index_bytes`` of benchmark text is broadcast at a time. A larger benchmark takes several
    passes, and only the hits are materialized between them.
    """
    return _scan_documents(
        docs.select("doc_id", "text"), benchmark, window, max_index_bytes
    ).select("row.doc_id", "found.*")


def remove_contaminated_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return, unchanged, the rows for which ``find_contamination`` reports no hits."""
    return (
        _scan_documents(docs, benchmark, window, max_index_bytes)
        .where("found.n_hit = 0")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return all rows with the spans reported by ``find_contamination`` removed from ``text``. Nulls are preserved."""
    clean_starts = F.concat(F.array(F.lit(0)), F.col("found.spans.end"))
    clean_ends = F.concat(
        F.col("found.spans.start"), F.array(F.octet_length("row.text"))
    )
    text_bytes = F.col("row.text").cast("binary")
    clean_segments = F.zip_with(
        clean_starts,
        clean_ends,
        lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
            "string"
        ),
    )
    clean_text = F.when(F.col("row.text").isNotNull(), F.array_join(clean_segments, ""))
    scanned_df = _scan_documents(docs, benchmark, window, max_index_bytes)
    return scanned_df.select(
        F.col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


def _scan_documents(
    docs: DataFrame, benchmark: DataFrame, window: int, max_index_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in a ``found`` struct."""
    spark = docs.sparkSession
    normalized_text = F.regexp_replace("text", _WORD_SEPARATOR_PATTERN, " ").alias(
        "text"
    )
    items_df = (
        benchmark.where("text IS NOT NULL")
        .select(F.col("item_id").cast("string"), normalized_text)
        .distinct()
    )
    n_passes = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / max_index_bytes
        ),
    )
    rows_df = docs.select(F.struct("*").alias("row"))
    unscanned_df = rows_df.withColumn(
        "found", F.lit(None).cast(f"struct<{_RESULT_SCHEMA}>")
    )

    def broadcast_index(shard_id: int) -> Broadcast:
        shard = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes)) == shard_id
        ).toArrow()
        return spark.sparkContext.broadcast(vars(_WindowSet.of(shard, window)))

    def scan(df: DataFrame, index_bc: Broadcast) -> DataFrame:
        return df.select(
            "row",
            _make_search_udf(index_bc)(
                "row.text", "found.spans", "found.item_ids"
            ).alias("found"),
        )

    if n_passes == 1:
        return scan(unscanned_df, broadcast_index(0))
    # Hits depend only on the text. The id salts the join key so that duplicate texts do not cause skew.
    join_key = F.concat_ws(":", "row.doc_id", F.sha2("row.text", 256)).alias("key")
    with Scratch(spark, "contamination") as scratch:
        hit_dfs = []
        for index_bc in map(broadcast_index, range(1, n_passes)):
            hits_df = (
                scan(unscanned_df, index_bc)
                .where("found.n_hit > 0")
                .select(join_key, "found.spans", "found.item_ids")
            )
            hit_dfs.append(scratch.table(hits_df.distinct()))
            index_bc.destroy()
        merged_hits = F.struct(
            *[
                F.flatten(F.collect_list(name)).alias(name)
                for name in ("spans", "item_ids")
            ]
        )
        prior_hits_df = scratch.result(
            reduce(DataFrame.union, hit_dfs)
            .groupBy("key")
            .agg(merged_hits.alias("found"))
        )
    return scan(
        rows_df.select("row", join_key).join(prior_hits_df, "key", "left"),
        broadcast_index(0),
    )


def _make_search_udf(index_bc: Broadcast) -> Callable[..., Column]:
    """Create a UDF that searches a text and merges in the spans and item ids found by earlier passes."""

    def search(
        texts: pa.Array, prior_spans: pa.Array, prior_item_ids: pa.Array
    ) -> dict[str, object]:
        index, texts = _WindowSet(**index_bc.value), Texts.of(texts).lowered()
        words = texts.words(_WORD_BYTES)
        word_hashes = texts.hashes(words)
        remaining_words = words.room()
        text_indices = offsets_to_group_ids(words.offsets)
        matched_ids = [set(item_ids or ()) for item_ids in prior_item_ids.to_pylist()]
        hit_ranges = [
            np.searchsorted(
                words.starts, [text_start + span["start"], text_start + span["end"]]
            )
            for text_start, spans in zip(texts.offsets, prior_spans.to_pylist())
            for span in spans or ()
        ]
        lookup_item_ids = cache(index.holders)
        for width in index.widths:
            hashes = window_hashes(word_hashes, remaining_words, width)
            candidates = index.suspects(hashes)
            for first in candidates[remaining_words[candidates] >= width].tolist():
                if item_ids := lookup_item_ids(
                    _join_window_words(texts, words, first, width), hashes[first]
                ):
                    matched_ids[text_indices[first]] |= item_ids
                    hit_ranges.append((first, first + width))
        hit_mask = range_coverage_mask(
            *np.array(hit_ranges, np.int64).reshape(-1, 2).T, len(word_hashes)
        )
        run_starts, run_ends, offsets = runs(hit_mask, words.offsets)
        text_starts = texts.offsets[offsets_to_group_ids(offsets)]
        return {
            "n_words": np.diff(words.offsets),
            "n_hit": sum_by_group(hit_mask, words.offsets),
            "spans": to_span_list_array(
                offsets,
                words.starts[run_starts] - text_starts,
                words.ends[run_ends - 1] - text_starts,
            ),
            "item_ids": pa.array(
                [sorted(item_ids - {None}) for item_ids in matched_ids],
                pa.list_(pa.string()),
            ),
        }

    return make_text_udf(search, _RESULT_SCHEMA)


def _join_window_words(texts: Texts, words: WordSpans, first: int, width: int) -> bytes:
    """Join the words of a window with single spaces."""
    bounds = zip(
        words.starts[first : first + width].tolist(),
        words.ends[first : first + width].tolist(),
    )
    return b" ".join(texts.data[start:end] for start, end in bounds)
