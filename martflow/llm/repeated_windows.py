"""Word-level substring deduplication by iteratively doubling the window length.

A window can only repeat if both of its halves do, so only short windows are compared across the
whole corpus. Each later level checks windows of twice the length whose halves both repeated at the
previous level. Documents with no remaining candidates are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.arrays import (
    binary_array,
    byte_sizes,
    byte_view,
    list_sizes,
    sizes_to_offsets,
    slice_by_weight,
)
from martflow.llm.documents import (
    wrap_rows,
    distribute_partitions,
    select_texts_by_id,
    deduplicate_by_id,
    partition_count,
    stepwise,
    total_text_bytes,
    select_texts,
    unwrap_rows,
)
from martflow.llm.window_exchange import (
    BATCH_BYTES,
    FOUND,
    PACKETS,
    WindowSearchLevel,
    word_bounds,
)
from martflow.sources.scratch import ScratchSpace, materialize
from martflow.sources.tables import create_empty_df, union_all

WINDOWS_PER_BUCKET = 1 << 20
# Shorter windows repeat by chance too often to be useful for pruning.
MIN_LEVEL_WORDS = 4
TYPICAL_WORD_BYTES = 6


def remove_repeated_windows(
    docs: DataFrame, window_words: int = 20, bucket_windows: int = WINDOWS_PER_BUCKET
) -> DataFrame:
    """Remove from ``text`` all words in windows that also occur earlier, and add ``n_removed``.

    Occurrences are ordered by ``doc_id``, then by start position, so the first one is kept.
    Duplicates are detected on the original input. Each word is removed with its trailing whitespace.

    Texts that are null, empty or shorter than a window are unchanged, and long texts are not
    truncated. Rows with a null id are dropped, and for duplicate ids the greatest text is kept.
    Empty input gives empty output. Other columns are preserved, but ``n_removed`` is overwritten.
    """
    docs = deduplicate_by_id(docs)
    duplicates_df = find_duplicate_windows(
        select_texts(docs), window_words, bucket_windows
    )
    joined_df = wrap_rows(docs, doc_id=F.col("doc_id")).join(
        duplicates_df, "doc_id", "left"
    )
    has_duplicates = F.col("starts").isNotNull()
    removal_col = _remove_windows(
        F.when(has_duplicates, F.col("row.text")), F.col("starts"), window_words
    )
    deduped_text = F.when(has_duplicates, F.col("cut.kept").cast("string"))
    return unwrap_rows(
        joined_df.withColumn("cut", removal_col),
        deduped_text,
        n_removed=F.col("cut.n_removed"),
    )


def find_duplicate_windows(
    texts: DataFrame, window_words: int, bucket_windows: int
) -> DataFrame:
    """Return ``(doc_id, starts)`` for windows of ``window_words`` words that also occur earlier.

    Doubling stops when no candidates remain or the window length is reached, since any longer
    repeat is covered by its windows of that length.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    lengths = [window_words]
    while (half := partition_count(lengths[0], 2)) >= MIN_LEVEL_WORDS:
        lengths.insert(0, half)
    with stepwise(texts.sparkSession) as scratch:
        candidates = _Candidates.everything(texts, bucket_windows)
        for length, next_length in zip(lengths, lengths[1:]):
            candidates = candidates.extend(
                candidates.repeated(length), next_length - length, scratch
            )
            if not candidates.n_windows:
                return create_empty_df(
                    texts.sparkSession, "doc_id long, starts array<int>"
                )
        return materialize(
            candidates.repeated(window_words, exact=True, spare_first=True)
        )


def longest_repeat_lengths(docs: DataFrame, initial_words: int = 5) -> DataFrame:
    """Return each document's longest repeated window as ``(doc_id, n_words)``, to tune a threshold.

    Lengths start at ``initial_words`` and double until no candidates remain. Documents without
    repeats are omitted. Edge cases are handled as in ``remove_repeated_windows``.
    """
    with stepwise(docs.sparkSession) as scratch:
        candidates = _Candidates.everything(
            select_texts_by_id(docs), WINDOWS_PER_BUCKET
        )
        length, level_dfs = initial_words, []
        while candidates.n_windows:
            repeats_df = scratch.keep(candidates.repeated(length, exact=True))
            level_dfs.append(
                repeats_df.select("doc_id", F.lit(length).alias("n_words"))
            )
            candidates = candidates.extend(repeats_df, length, scratch)
            length *= 2
        longest_df = (
            union_all(level_dfs)
            .groupBy("doc_id")
            .agg(F.max("n_words").alias("n_words"))
        )
        return materialize(longest_df)


@dataclass(frozen=True)
class _Candidates:
    """Texts that may still contain a repeat, with candidate ``starts`` after the first level."""

    texts: DataFrame
    n_windows: int
    bucket_windows: int

    @classmethod
    def everything(cls, texts: DataFrame, bucket_windows: int) -> "_Candidates":
        n_windows = partition_count(total_text_bytes(texts), TYPICAL_WORD_BYTES)
        # Sort so a retried map task emits the same batches, as some reducers may have finished.
        return cls(texts.sortWithinPartitions("doc_id"), n_windows, bucket_windows)

    def repeated(
        self, length: int, exact: bool = False, spare_first: bool = False
    ) -> DataFrame:
        level = WindowSearchLevel(
            length,
            partition_count(self.n_windows, self.bucket_windows),
            exact,
            spare_first,
        )
        # Repeats occur in runs, so aggregate their starts into bitmaps of 64 consecutive positions.
        starts = F.expr(
            "filter(sequence(base, base + 63), at -> getbit(bits, at - base) = 1)"
        )
        return (
            distribute_partitions(
                self.texts.mapInArrow(level.send, PACKETS), level.n_buckets, "bucket"
            )
            .mapInArrow(level.receive, FOUND)
            .groupBy("doc_id", F.col("start").bitwiseAND(~63).alias("base"))
            .agg(F.expr("bit_or(shiftleft(1L, start & 63))").alias("bits"))
            .groupBy("doc_id")
            .agg(F.flatten(F.array_agg(starts)).alias("starts"))
        )

    def extend(
        self, repeats_df: DataFrame, shift: int, scratch: ScratchSpace
    ) -> "_Candidates":
        """Return the next candidates: repeated windows with another one ``shift`` words later."""
        candidate_starts = F.array_intersect(
            "starts", F.transform("starts", lambda start: start - shift)
        )
        extended_df = scratch.keep(
            repeats_df.select("doc_id", candidate_starts.alias("starts"))
        )
        texts = self.texts.drop("starts").join(
            extended_df.filter(F.size("starts") > 0), "doc_id"
        )
        texts, n_windows = scratch.keep_observed(texts, F.sum(F.size("starts")))
        return _Candidates(texts, n_windows or 0, self.bucket_windows)


def _remove_windows(text: Column, starts: Column, window_words: int) -> Column:
    @F.arrow_udf("kept binary, n_removed long")
    def remove_windows_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, window_starts in batches:
            for batch_slice in slice_by_weight(byte_sizes(texts), BATCH_BYTES):
                yield _remove_windows_batch(
                    texts[batch_slice], window_starts[batch_slice], window_words
                )

    return remove_windows_udf(text, starts)


def _remove_windows_batch(
    texts: pa.Array, starts: pa.Array, window_words: int
) -> pa.StructArray:
    data, offsets = byte_view(texts)
    word_starts, _ = word_bounds(data, offsets)
    first_word_indices = word_starts.searchsorted(offsets)
    window_starts = (
        np.repeat(first_word_indices[:-1], list_sizes(starts))
        + starts.flatten().to_numpy()
    )
    window_stops = np.zeros(len(word_starts), np.int64)
    window_stops[window_starts] = window_starts + window_words
    is_removed = np.maximum.accumulate(window_stops) > np.arange(len(word_starts))

    # Split the buffer into spans at the start of every word and every text.
    bounds = np.insert(word_starts, first_word_indices, offsets)
    keep_mask = np.insert(~is_removed, first_word_indices, True)[:-1]
    sizes = np.diff(bounds)
    text_offsets = sizes_to_offsets(sizes * keep_mask)[
        first_word_indices + np.arange(len(offsets))
    ]
    deduped_texts = binary_array(data[np.repeat(keep_mask, sizes)], text_offsets)
    n_removed = np.diff(sizes_to_offsets(is_removed)[first_word_indices])
    return pa.StructArray.from_arrays(
        [deduped_texts, pa.array(n_removed)], ["kept", "n_removed"]
    )
