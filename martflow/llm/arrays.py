"""Helpers for processing an Arrow batch of strings or lists as one flat array with offsets."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER_1 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_2 = np.uint64(0xBF58476D1CE4E5B9)


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat bytes and offsets. The inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def byte_sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any column."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_weight``. An oversized item gets its own."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``max_bytes`` of ``column`` each, as Spark sizes them by row count."""
    for batch in batches:
        for chunk in slice_by_weight(byte_sizes(batch[column]), max_bytes):
            yield batch[chunk]


def group_batches_by_partition(
    batches: Batches, column: str
) -> Iterator[tuple[int, Batches]]:
    """Group batches that are sorted by an integer column into ``(value, batches)`` pairs."""

    def split_into_runs(batch: pa.RecordBatch) -> Batches:
        starts = np.flatnonzero(run_start_mask(batch[column].to_numpy())).tolist()
        return (batch[start:stop] for start, stop in pairwise([*starts, len(batch)]))

    runs = (run for batch in batches for run in split_into_runs(batch))
    return groupby(runs, key=lambda run: run[column][0].as_py())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(32))
    values *= _HASH_MULTIPLIER_2
    values ^= values >> np.uint64(29)
    return values


def window_hashes(hashes: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """Extend sliding-window hashes from ``covered`` to ``length`` items by repeated doubling."""
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step] * _HASH_MULTIPLIER_1 + hashes[step:])
        covered += step
    return hashes


def connected_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map nodes 0 to ``n_nodes - 1`` to the smallest node reachable over the edges ``(a, b)``."""
    root = np.arange(n_nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root
