"""Minimizer-based segmentation, to co-locate equal substrings without comparing every position.

The anchor of a window of ``min_bytes`` bytes is the minimum hash among its substrings of
``anchor_bytes`` (a minimizer; Roberts et al., 2004). Equal windows have equal anchors, and
adjacent windows usually do. A segment is a run of windows sharing an anchor, so each window belongs
to exactly one segment, and all occurrences of a window fall in segments with the same anchor.
Word windows are segmented the same way, using words instead of bytes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from martflow.llm.arrays import (
    Batches,
    split_batches_by_bytes,
    byte_view,
    sliding_uint64,
    mix64,
    ranges,
    run_start_mask,
    window_hashes,
)
from martflow.llm.window_exchange import word_bounds, word_hashes

MIN_ANCHOR_BYTES = 8
CHUNK_WINDOWS = 1 << 17
WORD_BATCH_BYTES = 1 << 20

# ``recurs`` is true if the anchor occurs twice in the segment, which may then repeat internally.
SEGMENT_FIELDS = "start int, length int, anchor long, digest binary, recurs boolean"

_Hasher = Callable[[np.ndarray, int], np.ndarray]


def cut_segments(
    min_bytes: int, anchor_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Explode each row's ``content`` (at least ``min_bytes`` long) into one row per segment."""
    for batch in batches:
        data, offsets = byte_view(batch["content"])
        yield _build_segment_batch(
            batch, *_find_segments(data, offsets, min_bytes, anchor_bytes, _byte_hashes)
        )


def cut_word_segments(
    min_words: int, anchor_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Like ``cut_segments``, but for word windows. ``start`` and ``length`` are still in bytes."""
    for batch in split_batches_by_bytes(batches, "content", WORD_BATCH_BYTES):
        data, offsets = byte_view(batch["content"])
        word_starts, word_stops = word_bounds(data, offsets)
        if len(word_starts) < min_words:
            continue
        hashes = word_hashes(data, word_starts, word_stops)
        starts, stops, anchors, anchor_recurs = _find_segments(
            hashes,
            word_starts.searchsorted(offsets),
            min_words,
            anchor_words,
            window_hashes,
        )
        yield _build_segment_batch(
            batch, word_starts[starts], word_stops[stops - 1], anchors, anchor_recurs
        )


def _build_segment_batch(
    batch: pa.RecordBatch,
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray,
    anchor_recurs: np.ndarray,
) -> pa.RecordBatch:
    data, offsets = byte_view(batch["content"])
    row_indices = offsets.searchsorted(starts, "right") - 1
    content = memoryview(data)
    digests = [
        xxh3_128_digest(content[a:b]) for a, b in zip(starts.tolist(), stops.tolist())
    ]
    passthrough = batch.drop_columns("content").take(row_indices)
    return pa.record_batch(
        {
            **dict(zip(passthrough.schema.names, passthrough.columns)),
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "length": (stops - starts).astype(np.int32),
            "anchor": anchors.view(np.int64),
            "digest": pa.array(digests, pa.binary()),
            "recurs": anchor_recurs,
        }
    )


def _byte_hashes(data: np.ndarray, length: int) -> np.ndarray:
    return window_hashes(mix64(sliding_uint64(data)), length, covered=MIN_ANCHOR_BYTES)


def _find_segments(
    symbols: np.ndarray,
    offsets: np.ndarray,
    length: int,
    anchor_length: int,
    hasher: _Hasher,
) -> tuple[np.ndarray, ...]:
    """Return the starts, stops, anchors and recurrence flags of all segments.

    Positions are indices into ``symbols``, so they count either bytes or words.
    """
    chunks = [
        _find_chunk_segments(
            symbols, offsets, chunk_start, length, anchor_length, hasher
        )
        for chunk_start in range(0, len(symbols) - length + 1, CHUNK_WINDOWS)
    ]
    return tuple(map(np.concatenate, zip(*chunks)))


def _find_chunk_segments(
    symbols: np.ndarray,
    offsets: np.ndarray,
    chunk_start: int,
    length: int,
    anchor_length: int,
    hasher: _Hasher,
) -> tuple[np.ndarray, ...]:
    """Return segment starts, stops, anchors and recurrence flags for one chunk of windows."""
    chunk = symbols[chunk_start : chunk_start + CHUNK_WINDOWS + length - 1]
    n_windows = len(chunk) - length + 1
    hashes_per_window = length - anchor_length + 1
    hashes = hasher(chunk, anchor_length)
    anchors = _sliding_minimum(hashes, hashes_per_window)[:n_windows]

    # Also split runs where windows start or stop crossing a text boundary.
    is_start = run_start_mask(anchors)
    boundaries = np.concatenate([offsets, offsets - length + 1]) - chunk_start
    is_start[boundaries[(boundaries >= 0) & (boundaries < n_windows)]] = True
    starts = np.flatnonzero(is_start)
    stops = np.append(starts[1:], n_windows)
    is_within_text = (
        chunk_start + starts + length
        <= offsets[offsets.searchsorted(chunk_start + starts, "right")]
    )
    starts = starts[is_within_text]
    stops = stops[is_within_text]

    # Cap the segment length, since periodic text can keep the same anchor indefinitely.
    n_parts = -((starts - stops) // hashes_per_window)
    starts = np.repeat(starts, n_parts) + hashes_per_window * ranges(
        np.zeros_like(n_parts), n_parts
    )
    stops = np.minimum(starts + hashes_per_window, np.repeat(stops, n_parts))

    # The anchor recurs if the hash leaving one window is still the anchor of the next.
    recurrence_indices = np.flatnonzero(hashes[: n_windows - 1] == anchors[1:])
    anchor_recurs = recurrence_indices.searchsorted(
        starts
    ) < recurrence_indices.searchsorted(stops - 1)
    return (
        chunk_start + starts,
        chunk_start + stops + length - 1,
        anchors[starts],
        anchor_recurs,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
