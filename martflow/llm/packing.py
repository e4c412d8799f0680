"""Pack documents into training sequences of several context sizes.

See Yao et al., "Hierarchical Balance Packing", 2025. Short documents go into short contexts, where
attention is cheap, unless a longer sequence has room for them. The sequences of one optimizer step
share a context size and are distributed to balance attention cost across ranks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.arrays import (
    Batches,
    binary_array,
    split_batches_by_bytes,
    group_batches_by_partition,
    sizes_to_offsets,
    slice_by_weight,
)
from martflow.llm.documents import (
    distribute_partitions,
    select_texts_by_id,
    partition_count,
    total_text_bytes,
)
from martflow.llm.vocabulary import (
    BATCH_BYTES,
    TOKEN,
    VocabularyFile,
    WordwiseEncoder,
    load_tokenizer,
)

PIECES_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    context long, step_id long, rank long, token_ids binary"""

# Task memory used per document, in addition to its token ids.
DOCUMENT_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class PackingLayout:
    """The context sizes, and the shape of a step: ``n_ranks`` times ``rank_tokens`` tokens."""

    contexts: tuple[int, ...] = (256, 512, 1024, 2048)
    n_ranks: int = 8
    rank_tokens: int = 8192

    def __post_init__(self) -> None:
        if not self.contexts or min(self.contexts) < 1 or self.n_ranks < 1:
            raise ValueError(
                "a layout needs positive context sizes and at least one rank"
            )
        if self.rank_tokens < max(self.contexts):
            raise ValueError("rank_tokens must hold a sequence of the longest context")


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids. Pieces sort by length."""

    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_file: VocabularyFile,
    end_id: int,
    layout: PackingLayout = PackingLayout(),
    pool_bytes: int = 48 << 20,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and return one ``PIECES_SCHEMA`` row per packed piece.

    Documents are hash-partitioned by id into pools of about ``pool_bytes``, which mixes the sources
    and makes the result independent of the input partitioning. Each pool is packed in one task.
    Every token belongs to exactly one piece, and every sequence fills its ``context`` exactly,
    except for at most one per pool. A pool's last step for each context size may be incomplete.

    A null or empty text yields only ``end_id``, and a long text is split into full contexts plus a
    remainder. Length ties are broken by ``doc_id``. Rows with a null id are dropped, and duplicate
    ids keep the lexicographically greatest text. Other columns are ignored. Empty input returns no
    pieces.
    """
    texts = select_texts_by_id(docs)
    n_pools = partition_count(
        total_text_bytes(texts, per_row=DOCUMENT_OVERHEAD_BYTES), pool_bytes
    )
    pooled = texts.withColumn(
        "pool", F.pmod(F.xxhash64("doc_id"), F.lit(n_pools)).cast("int")
    )
    pack = partial(_pack_pools, tokenizer_file, end_id, layout)
    return distribute_partitions(pooled, n_pools, "pool", "doc_id").mapInArrow(
        pack, PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with padded token ids and piece lengths for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length")))
    sequences = pieces.groupBy("step_id", "rank", "sequence_id", "context").agg(
        sorted_pieces["length"].alias("piece_lengths"),
        F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)").alias("token_ids"),
    )
    n_bytes = (F.col("context") * TOKEN.itemsize).cast("int")
    pad = F.lit(np.array(pad_id, TOKEN).tobytes())
    return sequences.withColumn("token_ids", F.rpad("token_ids", n_bytes, pad))


def pack_tiers(
    n_tokens: list[int], contexts: tuple[int, ...]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into sequences, grouped by context size.

    Tiers are packed from longest to shortest. A sequence starts with the longest piece in its tier
    and is filled greedily with the longest pieces that fit, from that tier or a shorter one. A
    piece is split to fill the remaining space only when no whole piece fits.
    """
    tiers = _Tiers(contexts)
    max_context = max(contexts)
    for document, n in enumerate(n_tokens):
        for start in range(0, n, max_context):
            tiers.route(Piece(min(max_context, n - start), document, start))

    packed: dict[int, list[list[Piece]]] = {}
    for context, pending in tiers.waiting.items():
        packed[context] = []
        while pending:
            sequence = [pending.pop()]
            remaining = context - sequence[0].length
            while remaining and (
                piece := tiers.take_fitting(remaining) or tiers.cut_shortest(remaining)
            ):
                sequence.append(piece)
                remaining -= piece.length
            packed[context].append(sequence)
    return packed


def balance_steps(
    costs: np.ndarray, n_ranks: int, per_rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's step and rank, grouping by cost and assigning ranks in snake order."""
    position = np.empty(len(costs), np.int64)
    position[np.argsort(-costs, kind="stable")] = np.arange(len(costs))
    step, index_in_step = np.divmod(position, n_ranks * per_rank)
    round_index, slot = np.divmod(index_in_step, n_ranks)
    return step, np.where(round_index % 2, n_ranks - 1 - slot, slot)


class _Tiers:
    """Pending pieces, grouped by the smallest context that fits them and sorted by length."""

    def __init__(self, contexts: tuple[int, ...]):
        self._ascending = sorted(contexts)
        self.waiting: dict[int, list[Piece]] = {
            size: [] for size in reversed(self._ascending)
        }

    def route(self, piece: Piece) -> None:
        insort(
            self.waiting[self._ascending[bisect_left(self._ascending, piece.length)]],
            piece,
        )

    def take_fitting(self, capacity: int) -> Piece | None:
        for pieces in self.waiting.values():
            if n_fitting := bisect_left(pieces, (capacity + 1,)):
                return pieces.pop(n_fitting - 1)
        return None

    def cut_shortest(self, capacity: int) -> Piece | None:
        for pieces in reversed(self.waiting.values()):
            if pieces:
                length, document, start = pieces.pop(0)
                self.route(Piece(length - capacity, document, start + capacity))
                return Piece(capacity, document, start)
        return None


def _iter_placements(
    n_tokens: list[int], layout: PackingLayout
) -> Iterator[tuple[int, ...]]:
    """Yield ``(length, document, start, sequence, offset, context, step, rank)`` for each piece."""
    n_sequences = n_steps = 0
    for context, sequences in pack_tiers(n_tokens, layout.contexts).items():
        attention_costs = np.array(
            [sum(piece.length**2 for piece in pieces) for pieces in sequences]
        )
        steps, ranks = balance_steps(
            attention_costs, layout.n_ranks, layout.rank_tokens // context
        )
        for pieces, step, rank in zip(sequences, steps.tolist(), ranks.tolist()):
            offset = 0
            for piece in pieces:
                yield *piece, n_sequences, offset, context, n_steps + step, rank
                offset += piece.length
            n_sequences += 1
        n_steps += int(steps.max(initial=-1)) + 1


def _pack_pools(
    tokenizer_file: VocabularyFile, end_id: int, layout: PackingLayout, batches: Batches
) -> Iterator[pa.RecordBatch]:
    encoder = WordwiseEncoder.of(load_tokenizer(tokenizer_file))
    for pool, texts in group_batches_by_partition(batches, "pool"):
        yield from _pack_pool(encoder, end_id, layout, pool << 32, texts)


def _pack_pool(
    encoder: WordwiseEncoder,
    end_id: int,
    layout: PackingLayout,
    first_id: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and pack one pool, numbering its sequences and steps from ``first_id``."""
    doc_ids, tokens = [], []
    for batch in split_batches_by_bytes(batches, "text", BATCH_BYTES):
        ids, sizes = encoder.encode_with_end(batch["text"], end_id)
        tokens += np.split(
            ids.astype(np.min_scalar_type(ids.max())), np.cumsum(sizes)[:-1]
        )
        doc_ids += batch["doc_id"].to_numpy().tolist()

    n_tokens = [len(ids) for ids in tokens]
    placements = np.fromiter(_iter_placements(n_tokens, layout), (np.int64, 8))
    for batch_slice in slice_by_weight(placements[:, 0] * TOKEN.itemsize, BATCH_BYTES):
        length, document, start, sequence, offset, context, step, rank = placements[
            batch_slice
        ].T
        piece_tokens = [
            tokens[doc][pos : pos + n]
            for n, doc, pos in placements[batch_slice, :3].tolist()
        ]
        ids = np.concatenate(piece_tokens, dtype=TOKEN)
        yield pa.record_batch(
            {
                "doc_id": np.take(doc_ids, document),
                "start": start,
                "length": length,
                "doc_tokens": np.take(n_tokens, document),
                "sequence_id": first_id + sequence,
                "offset": offset,
                "context": context,
                "step_id": first_id + step,
                "rank": rank,
                "token_ids": binary_array(
                    ids, sizes_to_offsets(length) * TOKEN.itemsize
                ),
            }
        )
