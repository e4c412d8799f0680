"""Map and reduce sides of the shuffle that finds duplicate fixed-length word windows.

A corpus has as many windows as words, so they are shuffled as arrays, with one row (packet) per
batch and hash bucket. The map side deduplicates each batch and sends each distinct window once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from martflow.llm.arrays import (
    Batches,
    binary_array,
    split_batches_by_bytes,
    group_batches_by_partition,
    byte_view,
    sliding_uint64,
    list_array,
    list_sizes,
    mix64,
    parent_indices,
    ranges,
    run_start_mask,
    window_hashes,
)

# Rows with null keys hold windows already identified as duplicates on the map side.
PACKETS = "bucket int, doc_ids array<long>, starts array<int>, keys binary"
FOUND = "doc_id long, start int"

BATCH_BYTES = 4 << 20
# A reducer deduplicates its buffer each time it has received this many new windows.
FOLD_WINDOWS = 3 << 19


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop byte offsets of each word in a buffer of concatenated texts."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_word_byte & is_boundary[:-1]),
        np.flatnonzero(is_word_byte & is_boundary[1:]) + 1,
    )


@dataclass(frozen=True)
class WindowSearchLevel:
    """One search pass for duplicate windows of ``length`` words.

    An ``exact`` level compares 128-bit fingerprints. Other levels shuffle only 32 hash bits beyond
    those used for bucketing, giving no false negatives and a false positive rate of about 1 in
    4,000. With ``spare_first``, the occurrence with the lowest ``(doc_id, start)`` is not reported.
    """

    length: int
    n_buckets: int
    exact: bool
    spare_first: bool

    def send(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Map batches of ``doc_id``, ``text`` and optional candidate ``starts`` to packets."""
        for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
            doc_ids, starts, keys = self._windows(batch)
            if not len(starts):
                continue
            is_match, is_first = self._compare(doc_ids, starts, keys)
            local_matches = doc_ids[is_match], starts[is_match]
            yield self._packets(
                local_matches[0] + (local_matches[1] >> 12), *local_matches, None
            )
            keys = keys[is_first]
            packet_keys = keys if self.exact else keys.astype(np.uint32)
            yield self._packets(
                keys[:, 0] >> np.uint64(32),
                doc_ids[is_first],
                starts[is_first],
                packet_keys,
            )

    def receive(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Reduce packets, which must be sorted by bucket, to one row per reported window."""
        for _, packets in group_batches_by_partition(batches, "bucket"):
            yield from self._receive_bucket(packets)

    def _receive_bucket(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer, n_new = [], 0
        for batch in batches:
            yield _build_match_batch(
                *_window_positions(batch.filter(batch["keys"].is_null()))
            )
            keyed_packets = batch.filter(batch["keys"].is_valid())
            keys, _ = byte_view(keyed_packets["keys"])
            keys = (
                keys.view(np.uint64).reshape(-1, 2) if self.exact else _widen_keys(keys)
            )
            buffer.append((*_window_positions(keyed_packets), keys))
            n_new += len(keys)
            if n_new >= FOLD_WINDOWS:
                yield self._fold(buffer)
                n_new = 0
        if n_new:
            yield self._fold(buffer)

    def _windows(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = byte_view(batch["text"])
        word_starts, word_stops = word_bounds(data, offsets)
        doc_word_offsets = word_starts.searchsorted(offsets)
        if "starts" in batch.schema.names:
            counts = list_sizes(batch["starts"])
            starts = batch["starts"].flatten().to_numpy()
        else:
            counts = np.maximum(np.diff(doc_word_offsets) - self.length + 1, 0)
            starts = ranges(np.zeros_like(counts), counts).astype(np.int32)
        row_indices = parent_indices(counts)
        positions = doc_word_offsets[row_indices] + starts
        hashes = word_hashes(data, word_starts, word_stops)
        lanes = [hashes, mix64(~hashes)] if self.exact else [hashes]
        keys = np.column_stack(
            [window_hashes(lane, self.length)[positions] for lane in lanes]
        )
        return batch["doc_id"].to_numpy()[row_indices], starts, keys

    def _compare(
        self, doc_ids: np.ndarray, starts: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the windows to report and for one window per key (the first if exact)."""
        if self.exact:
            order = np.lexsort((starts, doc_ids, *keys.T))
        else:
            # Sorting with the index packed into the low bits is several times faster than argsort.
            index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
            packed = keys[:, 0] & ~index_mask | np.arange(len(keys), dtype=np.uint64)
            order = (np.sort(packed) & index_mask).view(np.int64)
        duplicates = np.flatnonzero(~run_start_mask(*keys[order].T))
        is_first = np.ones(len(keys), bool)
        is_first[order[duplicates]] = False
        is_match = ~is_first
        if not self.spare_first:
            is_match[order[duplicates - 1]] = True
        return is_match, is_first

    def _fold(self, buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        doc_ids, starts, keys = map(np.concatenate, zip(*buffer))
        is_match, is_first = self._compare(doc_ids, starts, keys)
        buffer[:] = [(doc_ids[is_first], starts[is_first], keys[is_first])]
        return _build_match_batch(doc_ids[is_match], starts[is_match])

    def _packets(
        self,
        partition_keys: np.ndarray,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        keys: np.ndarray | None,
    ) -> pa.RecordBatch:
        buckets = (partition_keys % self.n_buckets).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = np.argsort(buckets, kind="stable")
        buckets = buckets[order]
        offsets = np.append(np.flatnonzero(run_start_mask(buckets)), len(order))
        if keys is None:
            packed = pa.nulls(len(offsets) - 1, pa.large_binary())
        else:
            packed = binary_array(keys[order], offsets * keys.shape[1] * keys.itemsize)
        return pa.record_batch(
            {
                "bucket": buckets[offsets[:-1]].astype(np.int32),
                "doc_ids": list_array(doc_ids[order], offsets),
                "starts": list_array(starts[order], offsets),
                "keys": packed,
            }
        )


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each word by summing position-dependent hashes of its 8-byte chunks."""
    n_chunks = (stops - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + 8 * ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    remaining_bytes = (np.repeat(stops, n_chunks) - chunk_starts).view(np.uint64)
    chunks = sliding_uint64(data)[chunk_starts] << 8 * (
        8 - np.minimum(remaining_bytes, 8)
    )
    sums = np.cumsum(mix64(mix64(mix64(chunks) + remaining_bytes)))[
        np.cumsum(n_chunks) - 1
    ]
    return np.diff(sums, prepend=np.uint64(0))


def _widen_keys(key_bytes: np.ndarray) -> np.ndarray:
    return (key_bytes.view(np.uint32).astype(np.uint64) << np.uint64(32)).reshape(-1, 1)


def _window_positions(packets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        packets["doc_ids"].flatten().to_numpy(),
        packets["starts"].flatten().to_numpy(),
    )


def _build_match_batch(doc_ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": doc_ids, "start": starts})
