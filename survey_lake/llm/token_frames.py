"""Reader and writer for token files, which follow the Zstandard seekable format::

    frame, frame, ...   little-endian token ids; each frame is compressed independently
    document index      skippable frame: the token id width, then each document's id and length
    seek table          skippable frame: each frame's compressed size, decompressed size and checksum,
                        then the frame count

A frame holds whole documents, except that a long document spans several dedicated frames. Zstandard
decoders ignore skippable frames, so any of them can decompress the file to the raw token id stream.
"""

import struct
from bisect import bisect_left, bisect_right
from contextlib import suppress
from itertools import accumulate
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

# Magic numbers for the document index, seek table and seek table footer, plus the footer's checksum flag.
_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_WITH_CHECKSUMS = 0x80
# Struct formats for a skippable frame header, a seek table entry and the seek table footer.
_HEADER, _ENTRY, _FOOTER = "<II", "<III", "<IBI"
_HEADER_SIZE, _ENTRY_SIZE, _FOOTER_SIZE = map(
    struct.calcsize, (_HEADER, _ENTRY, _FOOTER)
)
# Document index entry: has-id flag, document id and token count.
_DOCUMENT_ENTRY_FORMAT = "<?qQ"


class CorruptTokenFileError(OSError):
    """Raised when a token file is truncated or fails checksum validation."""


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


class FrameWriter:
    """Writes documents to a stream, using ``width`` bytes per token id and at most ``frame_tokens`` ids per frame."""

    def __init__(
        self, stream: BinaryIO, width: int, frame_tokens: int, level: int
    ) -> None:
        self._stream = stream
        self._width = width
        self._frame_bytes = frame_tokens * width
        self._compressor = zstandard.ZstdCompressor(level)
        self._pending = bytearray()
        self._documents = bytearray()
        self._entries = bytearray()
        self.n_documents = self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Append a document."""
        data = ids.astype(f"<u{self._width}", copy=False).tobytes()
        if len(self._pending) + len(data) > self._frame_bytes:
            self._flush()
        self._pending += data
        self._documents += struct.pack(
            _DOCUMENT_ENTRY_FORMAT, doc_id is not None, doc_id or 0, len(ids)
        )
        self.n_documents += 1
        self.n_tokens += len(ids)

    def finish(self) -> None:
        """Flush buffered tokens, then write the document index and the seek table."""
        self._flush()
        index = zstandard.ZstdCompressor(write_checksum=True).compress(
            bytes([self._width]) + self._documents
        )
        self._write(_pack_skippable_frame(_INDEX_MAGIC, index), b"")
        footer = struct.pack(
            _FOOTER, len(self._entries) // _ENTRY_SIZE, _WITH_CHECKSUMS, _FOOTER_MAGIC
        )
        self._stream.write(
            _pack_skippable_frame(_TABLE_MAGIC, bytes(self._entries) + footer)
        )

    def _flush(self) -> None:
        for start in range(0, len(self._pending), self._frame_bytes):
            content = self._pending[start : start + self._frame_bytes]
            self._write(self._compressor.compress(content), content)
        self._pending.clear()

    def _write(self, frame: bytes, content: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class FrameReader:
    """Reads individual documents from a seekable stream.

    ``doc_ids`` and ``starts`` hold the document ids and token offsets, in file order.
    """

    def __init__(self, stream: BinaryIO, name: str = "the file") -> None:
        self._stream = stream
        self._name = name
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, decompressed_sizes, self._checksums = zip(*self._seek_table())
        self._stored_at = [0, *accumulate(compressed_sizes)]
        self._plain_at = [0, *accumulate(decompressed_sizes)]
        self._latest = None, b""

        index = self._decompress(
            self._read(*self._stored_at[-2:])[_HEADER_SIZE:], "the document index"
        )
        self._width = index[0]
        documents = list(struct.iter_unpack(_DOCUMENT_ENTRY_FORMAT, index[1:]))
        self.doc_ids = [doc_id if has_id else None for has_id, doc_id, _ in documents]
        self.starts = [0, *accumulate(n_tokens for *_, n_tokens in documents)]

    def ids(self, row: int) -> np.ndarray:
        """Return the token ids of the document at index ``row``, reading and verifying only the frames it spans."""
        start = self.starts[row] * self._width
        end = self.starts[row + 1] * self._width
        first_frame = bisect_right(self._plain_at, start) - 1
        content = b"".join(
            map(self._frame, range(first_frame, bisect_left(self._plain_at, end)))
        )
        return np.frombuffer(
            content[
                start - self._plain_at[first_frame] : end - self._plain_at[first_frame]
            ],
            f"<u{self._width}",
        )

    def _seek_table(self) -> list[tuple[int, int, int]]:
        self._stream.seek(0, 2)
        end = self._stream.tell() - _FOOTER_SIZE
        footer = self._read(end, end + _FOOTER_SIZE) if end > 0 else bytes(_FOOTER_SIZE)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        start = end - n_frames * _ENTRY_SIZE
        if (flags, magic) != (
            _WITH_CHECKSUMS,
            _FOOTER_MAGIC,
        ) or not _HEADER_SIZE <= start < end:
            raise CorruptTokenFileError(f"{self._name} does not end in a seek table")
        entries = list(struct.iter_unpack(_ENTRY, self._read(start, end)))
        if sum(size for size, *_ in entries) != start - _HEADER_SIZE:
            raise CorruptTokenFileError(
                f"{self._name} does not have the size that its seek table gives"
            )
        return entries

    def _frame(self, frame_index: int) -> bytes:
        if self._latest[0] != frame_index:
            content = self._decompress(
                self._read(*self._stored_at[frame_index : frame_index + 2]),
                f"frame {frame_index}",
            )
            expected_size = (
                self._plain_at[frame_index + 1] - self._plain_at[frame_index]
            )
            if (len(content), _checksum(content)) != (
                expected_size,
                self._checksums[frame_index],
            ):
                raise CorruptTokenFileError(
                    f"frame {frame_index} of {self._name} does not match its checksum"
                )
            self._latest = frame_index, content
        return self._latest[1]

    def _decompress(self, frame: bytes, label: str) -> bytes:
        decompressor = self._decompressor.decompressobj()
        with suppress(zstandard.ZstdError):
            content = decompressor.decompress(frame)
            if decompressor.eof:
                return content
        raise CorruptTokenFileError(f"{label} of {self._name} cannot be decompressed")

    def _read(self, start: int, end: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(end - start)
