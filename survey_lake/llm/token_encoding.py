"""Encode texts to token ids on executors with the ``tokenizers`` library.

The library spends most of its time normalizing and splitting words it has already seen. If a tokenizer
discards whitespace and no token spans it, a text's ids are the concatenation of its words' ids. In that
case only uncached words are passed to the library, and the rest are looked up in a cache.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
# Uncached words are encoded in batches, each followed by this rare separator to mark where its ids end.
_SEPARATOR, _WORDS_PER_CALL = "\a", 128
# Covers every ASCII whitespace character, adjacent to letters, digits, combining marks and punctuation.
_PROBE_TEXT = " It's  a\ttest ,\r\nof the 's 12 3\vΟΔΟΣ \u0301e\f... . 漢 字\n\nend "


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default from ``TOKENIZER_DIR``. Executors do not need the file."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text("utf-8")


class CachingEncoder:
    """Encodes texts without truncation or special tokens, caching the ids of about ``max_words`` words."""

    def __init__(self, definition: str, max_words: int = 1 << 21) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_words = max_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

        separator_ids, probe_ids, *ids_per_word = self._each(
            [_SEPARATOR, _PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        self.by_words = len(separator_ids) == 1 and probe_ids == [
            token_id for word_ids in ids_per_word for token_id in word_ids
        ]
        self._separator = separator_ids

    @property
    def greatest_id(self) -> int:
        """The maximum token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text, treating null as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.by_words:
            return pa.concat_arrays(
                [
                    pa.array(self._each([text]), _TOKEN_IDS_TYPE)
                    for text in texts.to_pylist()
                ]
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.LargeListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word, encoding and caching any misses. ``words`` must be distinct."""
        if len(self._words) > self._max_words:
            # Evict the newest entries: the words seen first tend to be the most frequent.
            self._words, self._ids = (
                self._words[: self._max_words // 2],
                self._ids[: self._max_words // 2],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))

        batches = (
            uncached[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, uncached])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.LargeListArray:
        ids = np.array(self._each([f" {_SEPARATOR} ".join([*words, ""])])[0], np.uint32)
        ends = np.flatnonzero(ids == self._separator[0])
        if len(ends) != len(words):
            # A word contains the separator, so fall back to encoding each word separately.
            return pa.array(self._each(words), _TOKEN_IDS_TYPE)
        return pa.LargeListArray.from_arrays(
            np.concatenate([[0], ends - np.arange(len(ends))]), np.delete(ids, ends)
        )
