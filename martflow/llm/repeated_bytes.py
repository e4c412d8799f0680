"""Deduplication of long byte strings with sharded suffix arrays.

A suffix array of the whole corpus would not fit on one machine, and arbitrary sharding would miss
cross-shard repeats. Texts are therefore split into segments and sharded by anchor (minimizer),
which co-locates all occurrences of a string (see ``segments``). A segment whose anchor occurs only
once cannot contain a repeat and is not indexed. Identical segments are indexed once, with their
count. They are already known to be full duplicates, so they are indexed only when a unique segment
shares their anchor.

Passages of many short words are found the same way, using words as the suffix array symbols.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.arrays import (
    Batches,
    binary_array,
    byte_sizes,
    byte_view,
    sizes_to_offsets,
    ranges,
)
from martflow.llm.documents import (
    wrap_rows,
    let,
    deduplicate_by_id,
    partition_count,
    stepwise,
    select_texts,
    unwrap_rows,
)
from martflow.llm.groups import skew_join
from martflow.llm.segments import (
    MIN_ANCHOR_BYTES,
    SEGMENT_FIELDS,
    cut_segments,
    cut_word_segments,
)
from martflow.llm.suffix_array import permuted_lcp, suffix_array
from martflow.llm.window_exchange import word_bounds
from martflow.operators.skew import broadcast_or_salted_join
from martflow.sources.scratch import ScratchSpace, materialize
from martflow.sources.tables import union_all

MIN_BYTES = 400
MIN_WORDS = 50
SHARD_BYTES = 1 << 20
# The initial anchor length is 1/6 of the window. Each refinement lengthens the anchor so that 1/6
# of its candidate positions remain.
REFINEMENT = 6

_SPAN = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
_CUT = pa.struct([("kept", pa.binary()), ("spans", pa.list_(_SPAN))])


def cut_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    min_words: int | None = None,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept``, the UTF-8 bytes of ``text`` outside those spans.

    Spans are the maximal byte ranges covered by substrings of ``min_bytes`` that also occur at
    another position, in the same or another document. All occurrences are removed, including
    overlapping ones, so no tie-breaking is needed. A span may end inside a multi-byte character.

    If ``min_words`` is set, also add ``passage_spans`` and the text ``passage_kept``. These follow
    ``remove_repeated_passages``, which also removes repeats of that many words in fewer bytes.

    Null texts are treated as empty, and long texts are not truncated. Rows with a null id are
    dropped, and for duplicate ids the greatest text is kept. Empty input gives empty output. Other
    columns are preserved unless their name collides with an added column.
    """
    wrapped_df = _with_repeated_ranges(docs, min_bytes, shard_bytes, min_words)
    original_bytes = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    removal_cols = {"cut": _remove_byte_ranges()}
    output_cols = {
        "removed_spans": F.coalesce("cut.spans", F.array()),
        "kept": F.coalesce("cut.kept", original_bytes),
    }
    if min_words is not None:
        removal_cols["wider"] = _remove_passage_ranges()
        output_cols["passage_spans"] = F.coalesce("wider.spans", F.array())
        output_cols["passage_kept"] = F.coalesce("wider.kept", original_bytes).cast(
            "string"
        )
    return unwrap_rows(wrapped_df.withColumns(removal_cols), **output_cols)


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove repeats of at least ``min_bytes`` or ``min_words``, preserving the input columns.

    Removes the spans found by ``cut_repeated_bytes`` and every run of ``min_words`` words that also
    occurs at another position, regardless of its byte length or the whitespace between words. Both
    kinds of repeat are detected on the original input, and all occurrences are removed.

    Spans are expanded to character boundaries so texts remain valid UTF-8. Documents left with only
    whitespace after removal are dropped. Texts without repeats, including nulls, are unchanged.
    """
    deduped_df = _with_repeated_ranges(
        docs, min_bytes, shard_bytes, min_words
    ).withColumn("cut", _remove_passage_ranges())
    text = F.col("cut.kept").cast("string")
    return unwrap_rows(deduped_df.filter(text.isNull() | text.rlike(r"\S")), text)


@dataclass(frozen=True)
class _Window:
    """Minimum repeat ``length`` in bytes or words, with that unit's split and search functions."""

    length: int
    unit: str
    first_anchor_length: int
    cut: Callable[[int, int, Batches], Batches]
    search: Callable[[pa.Table, int], pa.Table]

    @classmethod
    def of_bytes(cls, length: int) -> "_Window":
        if length < MIN_ANCHOR_BYTES:
            raise ValueError(f"repeats must have at least {MIN_ANCHOR_BYTES} bytes")
        anchor_bytes = max(MIN_ANCHOR_BYTES, length // REFINEMENT // 8 * 8)
        return cls(length, "bytes", anchor_bytes, cut_segments, _find_byte_repeats)

    @classmethod
    def of_words(cls, length: int) -> "_Window":
        if length < 1:
            raise ValueError("repeats must have at least one word")
        return cls(
            length,
            "words",
            max(1, length // REFINEMENT),
            cut_word_segments,
            _find_word_repeats,
        )


def repeated_ranges(
    texts: DataFrame, min_bytes: int, shard_bytes: int, min_words: int | None = None
) -> DataFrame:
    """Return sorted byte ranges covering all repeats, as ``(doc_id, starts, stops, units)``.

    Ranges may overlap. ``units`` records whether each range was matched on "bytes" or "words".
    """
    windows = [_Window.of_bytes(min_bytes)]
    if min_words is not None:
        windows.append(_Window.of_words(min_words))
    contents = texts.select(
        F.col("doc_id").alias("owner"),
        F.lit(1).cast("long").alias("copies"),
        F.col("text").cast("binary").alias("content"),
    )
    with stepwise(texts.sparkSession) as result_scratch:
        repeat_dfs = []
        for window in windows:
            eligible_df = contents.filter(F.length("content") >= window.length)
            # Release each search's intermediate tables before starting the next.
            with ScratchSpace(texts.sparkSession) as scratch:
                anchor_length = window.first_anchor_length
                repeats_df = _repeats(
                    eligible_df, window, anchor_length, shard_bytes, scratch
                )
                repeat_dfs.append(
                    result_scratch.keep(repeats_df).withColumn(
                        "unit", F.lit(window.unit)
                    )
                )
        by_document = union_all(repeat_dfs).groupBy(F.col("owner").alias("doc_id"))
        sorted_ranges = F.sort_array(
            F.array_agg(F.struct("start", "stop", "unit"))
        ).alias("ranges")
        fields = (
            "ranges.start AS starts",
            "ranges.stop AS stops",
            "ranges.unit AS units",
        )
        return materialize(by_document.agg(sorted_ranges).selectExpr("doc_id", *fields))


def _repeats(
    contents: DataFrame,
    window: _Window,
    anchor_length: int,
    shard_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the repeated ranges ``(owner, start, stop)`` in ``(owner, copies, content)`` rows.

    An anchor is skewed when its distinct segments exceed the shard size, for example when a common
    passage appears in many different contexts. Those segments are split recursively with longer
    anchors. Recursion stops at the latest when the anchor spans the whole window: segments sharing
    an anchor then differ only in whitespace, if at all, so they are full duplicates.
    """
    candidates_df = scratch.keep(_candidates(contents, window, anchor_length, scratch))
    distinct_df, n_bytes = scratch.keep_observed(
        _distinct_segments(candidates_df, contents), F.sum("length")
    )
    anchor_skew_df = distinct_df.groupBy("anchor").agg(
        (F.sum("length") > shard_bytes).alias("is_crowded")
    )
    skewed_anchors_df, n_skewed = scratch.keep_counted(
        anchor_skew_df.filter("is_crowded")
    )
    distinct_df = broadcast_or_salted_join(
        distinct_df, skewed_anchors_df, n_skewed, ["anchor"], ["digest"]
    )

    shard_id = F.pmod(
        F.xxhash64("anchor"), F.lit(partition_count(n_bytes or 0, shard_bytes))
    )
    repeats_df = (
        distinct_df.filter(F.isnull("is_crowded"))
        .select(shard_id.alias("shard"), "digest", "anchor", "copies", "content")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_shard_repeats(shard, window),
            "owner binary, start int, stop int",
        )
    )
    if n_skewed:
        skewed_segments_df = distinct_df.filter("is_crowded").selectExpr(
            "digest AS owner", "copies", "content"
        )
        if anchor_length < window.length:
            next_anchor_length = (
                window.length - (window.length - anchor_length) // REFINEMENT
            )
            skewed_repeats_df = _repeats(
                skewed_segments_df, window, next_anchor_length, shard_bytes, scratch
            )
        else:
            skewed_repeats_df = skewed_segments_df.selectExpr(
                "owner", "0 AS start", "length(content) AS stop"
            )
        repeats_df = repeats_df.unionByName(skewed_repeats_df)

    segment_ranges_df = scratch.keep(repeats_df.toDF("digest", "from", "to"))
    joined_df = skew_join(
        candidates_df, segment_ranges_df, ["digest"], ["owner", "start"]
    )
    start = F.col("start")
    return joined_df.select("owner", start + F.col("from"), start + F.col("to")).toDF(
        *repeats_df.columns
    )


def _candidates(
    contents: DataFrame, window: _Window, anchor_length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, without their content."""
    schema = f"{contents.drop('content').schema.toDDL()}, {SEGMENT_FIELDS}"
    split_segments = partial(window.cut, window.length, anchor_length)
    segments_df = scratch.keep(contents.mapInArrow(split_segments, schema))
    occurrences = F.sum(F.col("copies") + F.col("recurs").cast("int")).alias(
        "occurrences"
    )
    repeated_anchors_df = (
        segments_df.groupBy("anchor")
        .agg(occurrences)
        .filter("occurrences > 1")
        .select("anchor")
    )
    return skew_join(
        segments_df,
        scratch.keep(repeated_anchors_df),
        ["anchor"],
        ["owner", "start"],
        "left_semi",
    )


def _distinct_segments(candidates_df: DataFrame, contents: DataFrame) -> DataFrame:
    """Deduplicate segments into ``(digest, anchor, length, copies, content)`` rows.

    Content is read from a single occurrence of each segment.
    """
    first_occurrence = F.min(F.struct("owner", "start")).alias("place")
    request = F.struct("digest", "anchor", "length", "copies", "place.start")
    requests_df = (
        candidates_df.groupBy("digest", "anchor", "length")
        .agg(F.sum("copies").alias("copies"), first_occurrence)
        .groupBy("place.owner")
        .agg(F.array_agg(request).alias("requests"))
    )

    def add_content(segment: Column, content: Column) -> Column:
        return segment.withField(
            "content", F.substring(content, segment.start + 1, segment.length)
        )

    segments_with_content = let(
        F.col("content"),
        lambda content: F.transform(
            "requests", lambda segment: add_content(segment, content)
        ),
    )
    return (
        contents.join(requests_df, "owner")
        .select(F.inline(segments_with_content))
        .drop("start")
    )


def _find_shard_repeats(shard: pa.Table, window: _Window) -> pa.Table:
    """Return the repeated ranges within each segment of a shard."""
    anchors = shard["anchor"].to_numpy()
    needs_search = np.isin(anchors, anchors[shard["copies"].to_numpy() == 1])
    duplicates = shard.filter(~needs_search)
    offsets = sizes_to_offsets(byte_sizes(duplicates["content"]))
    repeat_tables = [_to_segment_ranges(duplicates, offsets, offsets[:-1], offsets[1:])]
    if needs_search.any():
        repeat_tables.append(window.search(shard.filter(needs_search), window.length))
    return pa.concat_tables(repeat_tables)


def _find_byte_repeats(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Find repeated byte ranges using a single suffix array over the shard's segments."""
    data, offsets = byte_view(shard["content"].combine_chunks())
    return _to_segment_ranges(
        shard, offsets, *_find_repeated_runs(shard, data, offsets, min_bytes)
    )


def _find_word_repeats(shard: pa.Table, min_words: int) -> pa.Table:
    """Like ``_find_byte_repeats``, but use each word's dense rank in the shard as its symbol."""
    data, offsets = byte_view(shard["content"].combine_chunks())
    word_starts, word_stops = word_bounds(data, offsets)
    words_and_gaps = binary_array(
        data, np.column_stack([word_starts, word_stops]).ravel()
    )
    symbols = pc.rank(words_and_gaps[::2], tiebreaker="dense").to_numpy()
    run_starts, run_stops = _find_repeated_runs(
        shard, symbols, word_starts.searchsorted(offsets), min_words
    )
    return _to_segment_ranges(
        shard, offsets, word_starts[run_starts], word_stops[run_stops - 1]
    )


def _find_repeated_runs(
    shard: pa.Table, symbols: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices in ``symbols`` of each run of repeated windows."""
    n_segments = len(shard)
    # A unique separator after each segment prevents matches from crossing segment boundaries.
    separators = np.arange(n_segments)[::-1]
    text = np.insert(symbols.astype(np.int32) + n_segments, offsets[1:], separators)
    segment_starts = offsets[:-1] + np.arange(n_segments)

    previous_suffix, lcp = permuted_lcp(text, suffix_array(text))
    is_repeated = lcp >= length
    is_repeated[previous_suffix[is_repeated]] = True
    is_duplicate = shard["copies"].to_numpy() > 1
    is_repeated[
        ranges(
            segment_starts[is_duplicate], np.diff(offsets)[is_duplicate] - length + 1
        )
    ] = True

    run_starts, run_stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    n_separators = segment_starts.searchsorted(run_starts, "right") - 1
    return run_starts - n_separators, run_stops + length - 1 - n_separators


def _to_segment_ranges(
    shard: pa.Table, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Table:
    segment_indices = offsets.searchsorted(starts, "right") - 1
    return pa.table(
        {
            "owner": shard["digest"].take(segment_indices),
            "start": (starts - offsets[segment_indices]).astype(np.int32),
            "stop": (stops - offsets[segment_indices]).astype(np.int32),
        }
    )


def _with_repeated_ranges(
    docs: DataFrame, min_bytes: int, shard_bytes: int, min_words: int | None
) -> DataFrame:
    """Left-join wrapped rows to ``repeated_ranges``; documents without repeats get null ranges."""
    docs = deduplicate_by_id(docs)
    ranges_df = repeated_ranges(select_texts(docs), min_bytes, shard_bytes, min_words)
    return wrap_rows(docs, doc_id=F.col("doc_id")).join(ranges_df, "doc_id", "left")


def _remove_byte_ranges() -> Column:
    byte_ranges = F.filter(
        F.arrays_zip("starts", "stops", "units"), lambda span: span.units == "bytes"
    )
    return _remove_text_ranges(
        byte_ranges.starts, byte_ranges.stops, whole_characters=False
    )


def _remove_passage_ranges() -> Column:
    return _remove_text_ranges(F.col("starts"), F.col("stops"), whole_characters=True)


def _remove_text_ranges(
    starts: Column, stops: Column, whole_characters: bool
) -> Column:
    """Remove the given ranges from ``row.text`` and return a ``(kept, spans)`` struct.

    Texts without ranges stay in the JVM and yield null.
    """

    @F.arrow_udf("kept binary, spans array<struct<start: int, stop: int>>")
    def remove_ranges_udf(
        contents: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(
                column.to_numpy(zero_copy_only=False)
                for column in (contents, starts, stops)
            )
        )
        return pa.array(
            [row[0] and _remove_ranges(*row, whole_characters) for row in rows], _CUT
        )

    content = F.when(F.size(starts) > 0, F.col("row.text").cast("binary"))
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its result.
    return remove_ranges_udf.asNondeterministic()(content, starts, stops)


def _remove_ranges(
    content: bytes, starts: np.ndarray, stops: np.ndarray, whole_characters: bool
) -> tuple[bytes, list[tuple[int, int]]]:
    spans: list[tuple[int, int]] = []
    for start, stop in zip(starts.tolist(), stops.tolist()):
        while whole_characters and start > 0 and content[start] & 0xC0 == 0x80:
            start -= 1
        while whole_characters and stop < len(content) and content[stop] & 0xC0 == 0x80:
            stop += 1
        if spans and start <= spans[-1][1]:
            start = spans[-1][0]
            stop = max(stop, spans.pop()[1])
        spans.append((start, stop))
    bounds = [0, *(bound for span in spans for bound in span), len(content)]
    return b"".join(content[a:b] for a, b in zip(bounds[::2], bounds[1::2])), spans
