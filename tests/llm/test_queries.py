"""Test the built-in queries on the sample corpus against plain Python and tokenizer libraries."""

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from itertools import accumulate, combinations
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from martflow.llm import queries
from martflow.llm.bpe import SPLIT_PATTERN, read_ranks
from martflow.llm.vocabulary import TOKEN, VocabularyFile, load_tokenizer
from martflow.sources.tables import table_path
from tests.llm.brute_force import (
    fingerprint,
    remove_repeated_bytes,
    find_connected_components,
    passes_luhn,
    compute_quality_signals,
    without_passages,
)
from tests.llm.support import collect_by_id, documents

QUERIES = (
    queries.simhash_near_dedup,
    queries.suffix_array_dedup,
    queries.pii_surrogates,
    queries.host_quality_rules,
    queries.token_file_round_trip,
    queries.sequence_packing,
    queries.bpe_round_trip,
    queries.token_counts,
)
# Matches the PII and secret formats present in the sample corpus.
PII_PATTERN = re.compile(
    r"\w[\w.]*@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}|AKIA\w{16}\b"
    r"|(?<=password=)\w+|(?<=token = \")\w+"
)


def pack_token_ids(token_ids):
    return np.array(token_ids, TOKEN).tobytes()


def encode_texts(texts, vocab_name, end_id):
    encode = load_tokenizer(VocabularyFile.read(vocab_name)).encode
    return {
        n: [*encode(text, add_special_tokens=False).ids, end_id]
        for n, text in texts.items()
    }


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(table_path(sample_dir, "documents")).sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


@pytest.fixture(scope="module")
def rows(spark, sample_dir):
    def run_query(query):
        return sorted(query(spark, sample_dir).collect())

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
    return lambda query: futures[query].result()


def test_token_files(rows, texts):
    token_ids = encode_texts(texts, "byte_bpe_50k.json", end_id=0)
    starts = accumulate(map(len, token_ids.values()), initial=0)
    expected = [
        (n, start, len(token_ids[n]), crc32(pack_token_ids(token_ids[n])))
        for n, start in zip(token_ids, starts)
    ]
    assert rows(queries.token_file_round_trip) == expected


def test_bpe(rows, texts):
    ranks = read_ranks(VocabularyFile.read("byte_bpe_multi_50k.tiktoken"))
    bpe = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_ids = {n: bpe.encode_ordinary(text) for n, text in texts.items()}
    assert rows(queries.bpe_round_trip) == [
        (
            n,
            len(token_ids[n]),
            sha256(pack_token_ids(token_ids[n])).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for n, text in texts.items()
    ]


def test_token_counts(rows, texts):
    model = SentencePieceProcessor(
        model_proto=VocabularyFile.read("piece_bpe_32k.model").content
    )
    counts = {n: len(model.encode(text)) for n, text in texts.items()}
    expected = [
        (n, len(text.encode()), counts[n], counts[n] > 4096)
        for n, text in texts.items()
    ]
    assert rows(queries.token_counts) == expected


def test_packing_limits_padding_and_document_splits(rows, texts):
    token_ids = encode_texts(texts, "word_bpe_49k.json", end_id=1)
    pieces = rows(queries.sequence_packing)
    packed_counts = Counter()
    sequence_lengths = Counter()
    for piece in pieces:
        assert piece.start == packed_counts[piece.doc_id]
        assert piece.ids_crc32 == crc32(
            pack_token_ids(token_ids[piece.doc_id][piece.start :][: piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert packed_counts == {n: len(tokens) for n, tokens in token_ids.items()}
    assert (
        sum(
            length not in (256, 512, 1024, 2048) for length in sequence_lengths.values()
        )
        <= 1
    )
    assert len(pieces) < 1.3 * sum(
        -(-len(tokens) // 2048) for tokens in token_ids.values()
    )


def test_suffix_arrays(rows, texts):
    byte_results = remove_repeated_bytes(texts.values(), 400)
    passage_results = [
        remaining.encode() for remaining, _ in without_passages(texts.values(), 400, 50)
    ]
    sizes = [len(text.encode()) for text in texts.values()]
    assert rows(queries.suffix_array_dedup) == [
        (n, size, size - len(kept_bytes), len(spans), sha256(kept_bytes).hexdigest())
        + (size - len(passage_kept_bytes), sha256(passage_kept_bytes).hexdigest())
        for n, size, (kept_bytes, spans), passage_kept_bytes in zip(
            texts, sizes, byte_results, passage_results
        )
    ]


def test_suffix_array_dedup_removes_word_passage_below_byte_threshold(spark, tmp_path):
    passage = " ".join(f"w{n}" for n in range(51))
    docs = documents(spark, [f"a {passage} b", f"c {passage} d", "clean"])
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    result_df = queries.suffix_array_dedup(spark, str(tmp_path))
    assert collect_by_id(
        result_df, "n_removed", "n_passage_removed", "passage_kept_sha256"
    ) == {
        0: (0, len(passage), sha256(b"a  b").hexdigest()),
        1: (0, len(passage), sha256(b"c  d").hexdigest()),
        2: (0, 0, sha256(b"clean").hexdigest()),
    }


def test_simhash(rows, texts):
    fingerprints = {n: fingerprint(text) % 2**64 for n, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    component_ids = find_connected_components(fingerprints, edges)
    assert rows(queries.simhash_near_dedup) == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints
    ]


def test_quality_rules_do_not_reject_normal_hosts(rows, texts):
    signals = {n: compute_quality_signals(text) for n, text in texts.items()}
    expected = [(n, *values, not values[-1]) for n, values in signals.items()]
    assert [row[:8] for row in rows(queries.host_quality_rules)] == expected


def test_replaces_pii_and_preserves_texts_without_pii(rows, texts):
    results = rows(queries.pii_surrogates)
    assert [row.doc_id for row in results] == list(texts)
    assert sum(row.n_replaced for row in results) > 20
    for doc_id, text, n_replaced in results:
        numbers = set(re.findall(r"\b\d{16}\b", texts[doc_id]))
        card_numbers = {
            number for number in numbers if number[0] in "23456" and passes_luhn(number)
        }
        pii_values = [*PII_PATTERN.findall(texts[doc_id]), *card_numbers]
        assert all(number in text for number in numbers - card_numbers)
        assert not [value for value in pii_values if value in text]
        assert pii_values or (text, n_replaced) == (texts[doc_id], 0)
