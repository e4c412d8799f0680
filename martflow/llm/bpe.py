"""Byte-level BPE as a tree reduction over a monoid.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding
of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Two encodings
can therefore be joined by re-encoding only a window around their boundary: once the window's
outermost tokens are unchanged, all adjacent pairs are valid and nothing outside can change. That
join is associative with the empty sequence as identity, so halves can be encoded independently.
"""

from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.arrays import byte_sizes, byte_view, slice_by_weight
from martflow.llm.documents import text_or_empty
from martflow.llm.vocabulary import BATCH_BYTES, TOKEN, VocabularyFile, WordwiseEncoder

# Pre-tokenization: contractions, words, numbers, symbols and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_BYTES = 8
LEAF_TOKENS = 256
CACHED_WINDOWS = 1 << 17

Tokens = tuple[int, ...]


def encode_documents(docs: DataFrame, ranks_file: VocabularyFile) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``, packed as little-endian unsigned 32-bit integers.

    ``ranks_file`` has one base64 token and its rank per line. There are no special tokens. Null and
    empty texts produce no ids, and texts and pieces of any length are encoded whole. Rows are
    processed independently without a shuffle, so duplicate rows and null ids are preserved, and
    empty input gives empty output. An existing ``token_ids`` column is replaced.
    """

    @F.arrow_udf("binary")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode(batches, read_ranks(ranks_file))

    return docs.withColumn("token_ids", bpe_encode(text_or_empty()))


def decode_documents(encoded: DataFrame, ranks_file: VocabularyFile) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    Null ``token_ids`` decode to empty bytes. An out-of-vocabulary id fails the job.
    """

    @F.arrow_udf("binary")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_lookup = _build_token_lookup(read_ranks(ranks_file))
        for ids in batches:
            for chunk in slice_by_weight(byte_sizes(ids), BATCH_BYTES):
                yield _decode(ids[chunk], token_lookup)

    return encoded.withColumn("decoded", bpe_decode("token_ids"))


def encode_and_decode(docs: DataFrame, ranks_file: VocabularyFile) -> DataFrame:
    """Fuse ``encode_documents`` and ``decode_documents`` to use one Python worker, not two."""

    @F.arrow_udf("token_ids binary, decoded binary")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = read_ranks(ranks_file)
        token_lookup = _build_token_lookup(ranks)
        for ids in _encode(batches, ranks):
            yield pa.StructArray.from_arrays(
                [ids, _decode(ids, token_lookup)], ["token_ids", "decoded"]
            )

    result = bpe_round_trip(text_or_empty())
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def read_ranks(file: VocabularyFile) -> dict[bytes, int]:
    lines = filter(None, map(bytes.split, file.content.splitlines()))
    return {b64decode(token): int(rank) for token, rank in lines}


class BpeMonoid:
    """BPE encoder for one rank table, with an associative join over encodings."""

    def __init__(self, ranks: dict[bytes, int], leaf_bytes: int = LEAF_BYTES):
        self._ranks, self._leaf_bytes = ranks, leaf_bytes
        self._bytes_of = {rank: token for token, rank in ranks.items()}.__getitem__
        self._pieces_of = regex.compile(SPLIT_PATTERN).findall
        self._merge_short = lru_cache(CACHED_WINDOWS)(self._merge)

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Pre-tokenize and encode each text. A piece in the vocabulary maps directly to its id."""
        encoded = []
        for text in texts:
            ids: list[int] = []
            for piece in map(str.encode, self._pieces_of(text)):
                ids += (
                    (self._ranks[piece],)
                    if piece in self._ranks
                    else self.encode(piece)
                )
            encoded.append(ids)
        return encoded

    def encode(self, data: bytes) -> Tokens:
        if len(data) <= self._leaf_bytes:
            return self._merge_short(data)
        middle = len(data) // 2
        return self.join(self.encode(data[:middle]), self.encode(data[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Join two encodings by re-encoding a boundary window, doubling each side until stable."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            window = left[-n_left:] + right[:n_right]
            data = b"".join(map(self._bytes_of, window))
            merged = self._merge_short(data) if len(window) <= 3 else self._merge(data)
            left_is_stable = n_left >= len(left) or merged[0] == window[0]
            right_is_stable = n_right >= len(right) or merged[-1] == window[-1]
            if left_is_stable and right_is_stable:
                return left[:-n_left] + merged + right[n_right:]
            n_left *= 1 if left_is_stable else 2
            n_right *= 1 if right_is_stable else 2

    def _merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window by merging adjacent pairs, lowest rank first, then leftmost."""
        get_rank, size = self._ranks.get, len(data)
        # Indexed by token start offset: its end (0 once merged) and the previous token's start.
        end = list(range(1, size + 1))
        prev_start = list(range(-1, size - 1))
        merges = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(data[start : start + 2])) is not None
        ]
        heapify(merges)
        while merges:
            _, start, stop = heappop(merges)
            middle = end[start]
            if not 0 < middle < size or end[middle] != stop:
                continue
            end[start], end[middle] = stop, 0
            if start and (rank := get_rank(data[prev_start[start] : stop])) is not None:
                heappush(merges, (rank, prev_start[start], stop))
            if stop < size:
                prev_start[stop] = start
                if (rank := get_rank(data[start : end[stop]])) is not None:
                    heappush(merges, (rank, start, end[stop]))
        return tuple(
            [self._ranks[data[start:stop]] for start, stop in enumerate(end) if stop]
        )


def _encode(batches: Iterator[pa.Array], ranks: dict[bytes, int]) -> Iterator[pa.Array]:
    encoder = WordwiseEncoder(BpeMonoid(ranks).encode_texts)
    for texts in batches:
        for chunk in slice_by_weight(byte_sizes(texts), BATCH_BYTES):
            yield encoder.encode(texts[chunk])


def _build_token_lookup(ranks: dict[bytes, int]) -> pa.Array:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
        pa.large_binary(),
    )


def _decode(encoded: pa.Array, token_lookup: pa.Array) -> pa.Array:
    """Look up the tokens of all rows at once, then concatenate each row by tree reduction."""
    id_bytes, offsets = byte_view(encoded)
    ids = id_bytes.view(TOKEN)
    if (
        ids.max(initial=0) >= len(token_lookup)
        or (tokens := token_lookup.take(ids)).null_count
    ):
        raise ValueError("a token id is not in the vocabulary")
    token_bytes, token_offsets = byte_view(tokens)

    def concat_tokens(start: int, stop: int) -> bytes:
        if stop - start <= LEAF_TOKENS:
            return token_bytes[token_offsets[start] : token_offsets[stop]].tobytes()
        middle = (start + stop) // 2
        return concat_tokens(start, middle) + concat_tokens(middle, stop)

    bounds = np.floor_divide(offsets, TOKEN.itemsize).tolist()
    return pa.array(list(map(concat_tokens, bounds, bounds[1:])), pa.large_binary())
