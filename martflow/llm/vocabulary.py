"""Tokenizer loading and batch encoding with a per-word cache.

Token ids are passed between operators as ``binary``: little-endian unsigned 32-bit integers.
"""

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from martflow.llm.arrays import binary_array, byte_sizes, byte_view, slice_by_weight

TOKEN = np.dtype("<u4")
# Per-task size limits for an encoding batch, the word cache and a single tokenizer call.
BATCH_BYTES = 4 << 20
CACHE_BYTES = 48 << 20
CALL_BYTES = 64 << 10
# Number of uncached words concatenated per tokenizer input, and the rare word that delimits them.
JOINED_WORDS = 128
SEPARATOR = b" ^"

# Sample text covering every kind of split point that the encoders use.
PROBE = "It's 12 o'clock,  in the New York office.\n\n Déjà vu, of the 日本 (sort) \t of ▁ thing. "

# Lookup table of UTF-8 lead bytes that never start a whitespace character.
_SOLID = np.ones(256, bool)
_SOLID[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False

EncodeWords = Callable[[list[str]], Sequence[Sequence[int]]]


@dataclass(frozen=True)
class VocabularyFile:
    """A tokenizer file that is read on the driver and serialized with the tasks."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "VocabularyFile":
        """Read a file, resolving relative names against ``folder`` (default ``$TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        return cls(path.name, path.read_bytes())


def load_tokenizer(file: VocabularyFile) -> Tokenizer:
    """Load a ``tokenizers`` model without truncation or padding, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class WordwiseEncoder:
    """Text encoder that caches token ids so each distinct word is tokenized once per task.

    Texts are split before a space followed by a visible character, and between a lowercase letter
    and a comma or period. Common pre-tokenizers split at these points regardless of context.
    Splitting is disabled if it changes the token ids of ``PROBE``.

    ``join_words`` concatenates many words per input, for tokenizers with high per-input overhead.
    """

    def __init__(self, encode_words: EncodeWords, join_words: bool = False):
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())
        self._cuts_words, self._separator_id = True, None
        split_ids = self.encode(pa.array([PROBE]))
        self._cuts_words = split_ids.equals(
            self._encode_each(pa.array([PROBE.encode()]))
        )
        if join_words and self._cuts_words:
            [ids] = encode_words([SEPARATOR.decode()])
            self._separator_id = ids[0] if len(ids) == 1 else None

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "WordwiseEncoder":
        def encode_words(words: list[str]) -> list[list[int]]:
            return [
                e.ids
                for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)
            ]

        return cls(encode_words, join_words=True)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, treating null as empty and invalid UTF-8 as U+FFFD."""
        data, offsets = byte_view(texts)
        split_points = self._cuts(data, offsets)
        words = binary_array(data, split_points).dictionary_encode()
        id_bytes, word_offsets = byte_view(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return binary_array(
            id_bytes, word_offsets[np.searchsorted(split_points, offsets)]
        )

    def encode_with_end(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids with ``end_id`` after each text, and per-text token counts."""
        id_bytes, offsets = byte_view(self.encode(texts))
        offsets = offsets // TOKEN.itemsize
        return (
            np.insert(id_bytes.view(TOKEN), offsets[1:], end_id),
            np.diff(offsets) + 1,
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._cuts_words:
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces[_SOLID[data[spaces + 1]]]] = True
            after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
            is_boundary[1:-1] |= after_letter & (
                (data[1:] == ord(",")) | (data[1:] == ord("."))
            )
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, building the hash table on them, not the larger cache."""
        matches = pc.index_in(self._words, value_set=words)
        hits = matches.drop_null().to_numpy()
        cached_ids = self._ids.filter(matches.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        new_ids = self._encode_new(new_words)
        self._remember(new_words, new_ids)
        return _scatter_ids([cached_ids, new_ids], [hits, misses])

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache as many words as fit. Frequent words appear early, so nothing is evicted."""
        free_bytes = CACHE_BYTES - self._words.nbytes - self._ids.nbytes
        if n_to_cache := np.searchsorted(
            np.cumsum(byte_sizes(words) + byte_sizes(ids) + 16), free_bytes
        ):
            self._words = pa.concat_arrays([self._words, words[:n_to_cache]])
            self._ids = pa.concat_arrays([self._ids, ids[:n_to_cache]])

    def _encode_new(self, words: pa.Array) -> pa.Array:
        joinable = self._joinable(words)
        single_indices = np.flatnonzero(~joinable)
        joined_indices = np.flatnonzero(joinable)
        ids = [
            self._encode_each(batch)
            for batch in _batch_words(words.take(single_indices))
        ]
        ids += [
            self._encode_joined(batch)
            for batch in _batch_words(words.take(joined_indices))
        ]
        return _scatter_ids(ids, [single_indices, joined_indices])

    def _joinable(self, words: pa.Array) -> np.ndarray:
        """Flag words that start at a split point in any context and lack the separator character."""
        joinable = np.zeros(len(words), bool)
        if self._separator_id is not None:
            data, offsets = byte_view(words)
            has_separator = pc.match_substring(words, SEPARATOR.strip()).to_numpy(
                zero_copy_only=False
            )
            candidates = np.flatnonzero((np.diff(offsets) > 1) & ~has_separator)
            starts = offsets[candidates]
            joinable[candidates] = (data[starts] == ord(" ")) & _SOLID[data[starts + 1]]
        return joinable

    def _encode_joined(self, words: pa.Array) -> pa.Array:
        """Encode concatenated words and split on the separator id, or per word if ambiguous."""
        empty, separator = pa.array([b"", SEPARATOR], words.type)
        data, offsets = byte_view(pc.binary_join_element_wise(words, empty, separator))
        texts = binary_array(data, np.append(offsets[:-1:JOINED_WORDS], len(data)))
        ids = byte_view(self._encode_each(texts))[0].view(TOKEN)
        ends = np.flatnonzero(ids == self._separator_id)
        if len(ends) != len(words):
            return self._encode_each(words)
        id_offsets = np.append(0, ends - np.arange(len(ends)))
        return binary_array(np.delete(ids, ends), id_offsets * TOKEN.itemsize)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids = pa.array(self._encode_words(texts), pa.large_list(pa.uint32()))
        return binary_array(
            ids.values.to_numpy(), ids.offsets.to_numpy() * TOKEN.itemsize
        )


def _batch_words(words: pa.Array) -> list[pa.Array]:
    return [words[chunk] for chunk in slice_by_weight(byte_sizes(words), CALL_BYTES)]


def _scatter_ids(ids: list[pa.Array], indices: list[np.ndarray]) -> pa.Array:
    """Merge ``ids`` into one array, placing each element at its position in ``indices``."""
    order = np.argsort(np.concatenate(indices), kind="stable")
    return pa.chunked_array(ids, pa.large_binary()).combine_chunks().take(order)
