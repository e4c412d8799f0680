"""Reader and writer for token id files in the Zstandard seekable format.

    data frames       independent frames of little-endian ids, with all documents concatenated
    document index    a skippable frame: bytes per id, checksum, then (doc_id, n_tokens) pairs
    seek table        a skippable frame: compressed size, size and checksum of each preceding frame

Any Zstandard tool can decompress the file to the raw token ids. A reader that uses the seek table
decompresses only the frames that overlap the requested documents.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from martflow.llm.arrays import sizes_to_offsets

# Magic numbers and checksum flag of the seekable format, plus the document index's magic number.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
INDEX_MAGIC = 0x184D2A50

FRAME_HEADER = "<II"
INDEX_HEADER = "<IIII"
FOOTER = "<IBI"
SEEK_ENTRY = np.dtype([("stored_size", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


class CorruptFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class TokenFileWriter:
    """Streams documents to a file, holding only one frame, the index and seek table in memory."""

    def __init__(
        self, sink: BinaryIO, id_bytes: int, frame_tokens: int, level: int = 3
    ):
        self._sink = sink
        self._id_bytes = id_bytes
        self._frame_bytes = frame_tokens * id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._pending = b""
        self._entries: list[tuple[int, int, int]] = []
        self._index: list[bytes] = []

    def add(
        self, doc_ids: np.ndarray, n_tokens: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._index.append(np.column_stack([doc_ids, n_tokens]).astype("<i8").tobytes())
        data = self._pending + token_ids.astype(f"<u{self._id_bytes}").tobytes()
        flush_bytes = len(data) - len(data) % self._frame_bytes
        for start in range(0, flush_bytes, self._frame_bytes):
            self._write_data(data[start : start + self._frame_bytes])
        self._pending = data[flush_bytes:]

    def finish(self) -> None:
        if self._pending:
            self._write_data(self._pending)
        index = b"".join(self._index)
        header = struct.pack("<II", self._id_bytes, _checksum(index))
        self._write_frame(_skippable_frame(INDEX_MAGIC, header + index), content=b"")
        footer = struct.pack(FOOTER, len(self._entries), HAS_CHECKSUMS, FOOTER_MAGIC)
        seek_table = np.array(self._entries, SEEK_ENTRY).tobytes()
        self._sink.write(_skippable_frame(SEEK_TABLE_MAGIC, seek_table + footer))

    def _write_data(self, content: bytes) -> None:
        self._write_frame(self._compressor.compress(content), content)

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries.append((len(frame), len(content), _checksum(content)))


class TokenFileReader:
    """Provides random access to the documents described by ``doc_ids`` and ``token_offsets``."""

    def __init__(self, source: BinaryIO, file_size: int):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_frame = (-1, b"")

        footer_offset = file_size - struct.calcsize(FOOTER)
        n_frames, flags, magic = struct.unpack(
            FOOTER, self._read(footer_offset, file_size)
        )
        if (flags, magic) != (HAS_CHECKSUMS, FOOTER_MAGIC) or not n_frames:
            raise CorruptFileError("the file does not end in a seek table")
        seek_table = self._read(
            footer_offset - n_frames * SEEK_ENTRY.itemsize, footer_offset
        )
        self._entries = np.frombuffer(seek_table, SEEK_ENTRY)
        self._stored_at = sizes_to_offsets(self._entries["stored_size"])
        self._content_at = sizes_to_offsets(self._entries["size"])

        frame = self._read(*self._stored_at[-2:])
        magic, _, self._id_bytes, checksum = struct.unpack_from(INDEX_HEADER, frame)
        index = frame[struct.calcsize(INDEX_HEADER) :]
        if magic != INDEX_MAGIC or checksum != _checksum(index):
            raise CorruptFileError("the document index does not match its checksum")
        self.doc_ids, n_tokens = np.frombuffer(index, "<i8").reshape(-1, 2).T
        self.token_offsets = sizes_to_offsets(n_tokens)

    def tokens(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at position ``doc_index`` in the file."""
        start, stop = (
            self.token_offsets[doc_index : doc_index + 2] * self._id_bytes
        ).tolist()
        frame = int(self._content_at.searchsorted(start, "right")) - 1
        parts = []
        while (frame_start := int(self._content_at[frame])) < stop:
            parts.append(
                self._content(frame)[max(start - frame_start, 0) : stop - frame_start]
            )
            frame += 1
        return np.frombuffer(b"".join(parts), f"<u{self._id_bytes}")

    def _content(self, frame: int) -> bytes:
        if self._last_frame[0] != frame:
            compressed = self._read(*self._stored_at[frame : frame + 2])
            try:
                content = self._decompressor.decompress(compressed)
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {frame} cannot be decompressed"
                ) from error
            if (len(content), _checksum(content)) != self._entries[frame].item()[1:]:
                raise CorruptFileError(f"frame {frame} does not match its checksum")
            self._last_frame = frame, content
        return self._last_frame[1]

    def _read(self, start: int, stop: int) -> bytes:
        self._source.seek(max(int(start), 0))
        data = self._source.read(int(stop - start))
        if start < 0 or len(data) != stop - start:
            raise CorruptFileError("the file is shorter than its tables say")
        return data


def _skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(FRAME_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
