"""Token counting with an Arrow UDF that returns only counts, not token ids."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martflow.llm.arrays import byte_sizes, sizes_to_offsets, slice_by_weight
from martflow.llm.documents import text_or_empty
from martflow.llm.vocabulary import PROBE, VocabularyFile, load_tokenizer

SEGMENT_BYTES = 2 << 10
BATCH_BYTES = 1 << 20

# Matches an isolated space in UTF-8. The excluded bytes end SentencePiece's whitespace marker
# (U+2581) or may start a non-ASCII whitespace character.
SAFE_SPLIT_PATTERN = re.compile(
    rb" (?<=[^\x00-\x20\x81] )(?=[^\x00-\x20\xc2\xe1-\xe3])"
)


def count_tokens(docs: DataFrame, file: VocabularyFile, limit: int = 4096) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` to each row, without a shuffle.

    ``file`` is a SentencePiece ``.model`` or a ``tokenizers`` ``.json``. BOS and EOS tokens are not
    counted. Null and empty texts have zero tokens, and long texts are not truncated. Rows are
    processed independently, so duplicates and null ids are preserved, and empty input returns no
    rows. Existing columns with any of the three names are overwritten.
    """
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    with_counts = docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": token_count(text_or_empty(), file)}
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count(
    text: Column,
    file: VocabularyFile,
    segment_bytes: int = SEGMENT_BYTES,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Return a column with the number of tokens in ``text``.

    Each text is split at the first safe boundary after every ``segment_bytes``. Segments are
    tokenized in batches of ``batch_bytes``, so tokenizer memory usage is independent of text length.
    """

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _TokenCounter(file, segment_bytes, batch_bytes)
        for texts in batches:
            for chunk in slice_by_weight(byte_sizes(texts), batch_bytes):
                yield pa.array(counter.count(texts[chunk].fill_null(b"").to_pylist()))

    return n_tokens(text.cast("binary"))


class _TokenCounter:
    """Per-task token counter. Splitting is disabled if it changes the token ids of ``PROBE``."""

    def __init__(self, file: VocabularyFile, segment_bytes: int, batch_bytes: int):
        self._segment_bytes = segment_bytes
        self._batch_bytes = batch_bytes
        # SentencePiece prepends a space to every input, restoring the one dropped at a split point.
        self._restores_space = file.name.endswith(".model")
        if self._restores_space:
            model = SentencePieceProcessor(model_proto=file.content)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
        else:
            encode = load_tokenizer(file).encode_batch_fast
            self._encode = lambda texts: [
                e.ids for e in encode(texts, add_special_tokens=False)
            ]
        unsplit_ids, *segment_ids = self._ids(
            [PROBE.encode(), *self._split(PROBE.encode(), 1)]
        )
        self._may_split = unsplit_ids == [token for ids in segment_ids for token in ids]

    def count(self, texts: list[bytes]) -> np.ndarray:
        split_texts = [
            self._split(t, self._segment_bytes) if self._may_split else [t]
            for t in texts
        ]
        segments = [segment for text in split_texts for segment in text]
        lengths: list[int] = []
        for chunk in slice_by_weight(
            np.fromiter(map(len, segments), np.int64), self._batch_bytes
        ):
            lengths += map(len, self._ids(segments[chunk]))
        return np.add.reduceat(
            lengths, sizes_to_offsets([len(text) for text in split_texts])[:-1]
        )

    def _split(self, text: bytes, segment_bytes: int) -> list[bytes]:
        segments, start = [], 0
        while space := SAFE_SPLIT_PATTERN.search(text, start + segment_bytes):
            segments.append(text[start : space.start()])
            start = space.end() if self._restores_space else space.start()
        return [*segments, text[start:]]

    def _ids(self, segments: list[bytes]) -> list[list[int]]:
        return self._encode([segment.decode(errors="replace") for segment in segments])
