from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martflow.llm.packing import (
    PackingLayout,
    Piece,
    assemble_sequences,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from martflow.llm.vocabulary import TOKEN, VocabularyFile, load_tokenizer
from martflow.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_dirty_documents,
)


@settings(deadline=None, database=None)
@given(n_tokens=st.lists(st.integers(1, 100), max_size=40))
def test_packs_each_token_once_with_at_most_one_partial_sequence(n_tokens):
    packed = pack_tiers(n_tokens, (8, 16, 32))
    pieces = [
        piece for tier in packed.values() for sequence in tier for piece in sequence
    ]
    token_positions = [
        (piece.document, piece.start + k)
        for piece in pieces
        for k in range(piece.length)
    ]
    assert sorted(token_positions) == [
        (doc, k) for doc, n in enumerate(n_tokens) for k in range(n)
    ]
    padding = [
        size - sum(p.length for p in sequence)
        for size, tier in packed.items()
        for sequence in tier
    ]
    assert min(padding, default=0) >= 0 and np.count_nonzero(padding) <= 1


def test_fills_long_contexts_from_shorter_tiers_without_unnecessary_splits():
    assert pack_tiers([20, 12, 5, 3, 9, 7], (8, 16, 32)) == {
        32: [[Piece(20, 0, 0), Piece(12, 1, 0)]],
        16: [[Piece(9, 4, 0), Piece(7, 5, 0)]],
        8: [[Piece(5, 2, 0), Piece(3, 3, 0)]],
    }


def test_each_step_balances_sequence_count_and_load_across_ranks():
    costs = np.random.default_rng(0).integers(1000, 4000, 320)
    steps, ranks = balance_steps(costs, n_ranks=8, per_rank=4)
    assert set(np.bincount(steps * 8 + ranks)) == {4}
    rank_loads = np.bincount(steps * 8 + ranks, costs).reshape(-1, 8)
    assert (rank_loads.max(axis=1) / rank_loads.mean(axis=1)).max() < 1.02


def test_layout_rejects_context_longer_than_rank_tokens():
    with pytest.raises(ValueError):
        PackingLayout(contexts=(4096,), rank_tokens=2048)


def test_pieces_and_sequences_reconstruct_edge_case_documents(spark, monkeypatch):
    monkeypatch.setattr("martflow.llm.documents.MAX_TASKS", 1)
    vocab_file = VocabularyFile.read("word_bpe_49k.json")
    layout = PackingLayout((16, 32, 64), 2, 128)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 2000),
        *(generate_text(seed, 1 + seed % 25) for seed in range(60)),
    ]
    pieces_df = materialize(
        pack_documents(
            create_dirty_documents(spark, texts), vocab_file, 1, layout, 20_000
        )
    )
    rows = pieces_df.collect()

    reconstructed = defaultdict(bytes)
    sequences = defaultdict(bytes)
    contexts = defaultdict(set)
    for row in sorted(rows, key=lambda row: row.start):
        assert (len(reconstructed[row.doc_id]), len(row.token_ids)) == (
            4 * row.start,
            4 * row.length,
        )
        reconstructed[row.doc_id] += row.token_ids
    encode = load_tokenizer(vocab_file).encode
    token_ids = [
        [*encode(text or "", add_special_tokens=False).ids, 1] for text in texts
    ]
    assert reconstructed == {
        n: np.array(tokens, TOKEN).tobytes() for n, tokens in enumerate(token_ids)
    }

    for row in sorted(rows, key=lambda row: row.offset):
        assert row.doc_tokens == len(token_ids[row.doc_id])
        assert len(sequences[row.sequence_id]) == 4 * row.offset
        sequences[row.sequence_id] += row.token_ids
        contexts[row.step_id].add(row.context)
    assert {len(sizes) for sizes in contexts.values()} == {1}

    assembled = assemble_sequences(pieces_df, pad_id=0).collect()
    assert len(assembled) == len(sequences)
    for row in assembled:
        assert row.token_ids == sequences[row.sequence_id].ljust(4 * row.context, b"\0")
    n_pools = len({sequence_id >> 32 for sequence_id in sequences})
    assert (
        n_pools > 1
        and sum(sum(row.piece_lengths) < row.context for row in assembled) <= n_pools
    )


def test_empty_input_returns_no_pieces(spark):
    vocab_file = VocabularyFile.read("word_bpe_49k.json")
    assert pack_documents(documents(spark, []), vocab_file, 1).collect() == []
