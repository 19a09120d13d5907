"""Vectorized helpers for processing UTF-8 byte arrays on executors: word splitting, hashing and run detection."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Texts are processed in chunks that fit in the CPU cache. A text over the byte limit gets its own chunk.
PIECE_BYTES, PIECE_TEXTS = 1 << 19, 1 << 12

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask_table(members: bytes, negate: bool = False) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and other bytes to 0; ``negate`` inverts it."""
    return bytes((value in members) != negate for value in range(256))


NON_WHITESPACE_BYTES = build_byte_mask_table(b" \t\n\v\f\r", negate=True)


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of words. The words of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.starts)
        )


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build from an Arrow string or binary array, treating null as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            data[offsets[0] : offsets[-1]].to_pybytes() if data else b"",
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def words(self, word_bytes: bytes) -> WordSpans:
        """Find the maximal runs of bytes selected by the mask table ``word_bytes`` within each text."""
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def numbers(self, size: int) -> np.ndarray:
        """Return the ``size``-byte little-endian integer at every byte offset, zero-padded past the end."""
        return np.ndarray(
            len(self.data), f"<u{size}", self.data + bytes(size), strides=(1,)
        )

    def hashes(self, words: WordSpans) -> np.ndarray:
        """Compute a 64-bit hash of each word, eight bytes at a time."""
        lengths = words.ends - words.starts
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = 8 * positions_within_groups(n_chunks)
        excess_bytes = np.maximum(chunk_offsets + 8 - np.repeat(lengths, n_chunks), 0)
        chunks = self.numbers(8)[np.repeat(words.starts, n_chunks) + chunk_offsets] << (
            8 * excess_bytes
        ).view(np.uint64)
        chunk_hashes = mix(
            chunks
            + (chunk_offsets + excess_bytes + 1).view(np.uint64) * _HASH_MULTIPLIER
        )
        return sum_by_group(chunk_hashes, sizes_to_offsets(n_chunks))


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(
    hashes: np.ndarray, words_remaining: np.ndarray, width: int
) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    ngram_hashes = np.zeros(len(hashes), np.uint64)
    for offset in range(width):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += padded[offset : offset + len(hashes)] * (
            words_remaining > offset
        )
    return mix(ngram_hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per group. Groups may be empty."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the elements covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-group offsets of the maximal runs of true values within each group."""
    spans = Texts(mask.tobytes(), offsets).words(build_byte_mask_table(b"\1"))
    return spans.starts, spans.ends, spans.offsets


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array with one list per group."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_span_list_array(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build an Arrow list array with one list of (``start``, ``end``) structs per group."""
    return to_list_array(
        offsets,
        pa.StructArray.from_arrays(
            [pa.array(starts), pa.array(ends)], ["start", "end"]
        ),
    )


def pieces(
    texts: pa.Array, max_bytes: int = PIECE_BYTES, max_texts: int = PIECE_TEXTS
) -> Iterator[slice]:
    """Yield consecutive row slices that split the texts into chunks. An oversized text gets its own chunk."""
    texts = texts.cast(pa.large_binary())
    offsets = (
        np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
        if len(texts)
        else ()
    )
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_texts)
        yield slice(start, end)
        start = end


def make_text_udf(
    func: Callable[..., Mapping[str, object]], schema_ddl: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. It takes Arrow arrays, texts first, and returns one array per schema field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def to_struct_array(values: Mapping[str, object]) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(values[field.name]).cast(field.type) for field in arrow_type],
            fields=list(arrow_type),
        )

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            to_struct_array(func(*[column[rows] for column in columns]))
            for rows in pieces(columns[0])
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    return F.arrow_udf(apply, schema).asNondeterministic()
