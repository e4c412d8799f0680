"""Compare encoders and token counters with reference tokenizers run on unsplit text."""

import json
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from martflow.llm import vocabulary
from martflow.llm.bpe import (
    SPLIT_PATTERN,
    BpeMonoid,
    decode_documents,
    encode_documents,
    read_ranks,
)
from martflow.llm.token_counts import count_tokens, token_count
from martflow.llm.vocabulary import (
    TOKEN,
    VocabularyFile,
    WordwiseEncoder,
    load_tokenizer,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

FRAGMENTS = [
    *" \t\n\r.,'!a1",
    "  ",
    "s",
    "re",
    "the",
    "É",
    "́",
    " ",
    "　",
    "\x85",
    "я",
    "語",
]
FRAGMENTS += ["\x1c", "<|endoftext|>"]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 5000),
    " " + "a" * 3001,
    "=" * 2000 + " " * 999 + "x",
]
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def unpack_token_ids(encoded):
    return [np.frombuffer(ids, TOKEN).tolist() for ids in encoded.to_pylist()]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return load_tokenizer(VocabularyFile.read(request.param))


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(VocabularyFile.read(RANKS_FILE))


@pytest.fixture(scope="module")
def library_bpe(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def monoid(ranks):
    return BpeMonoid(ranks, leaf_bytes=1)


@settings(deadline=None, database=None)
@given(texts=st.lists(TRICKY_TEXT, max_size=4))
def test_wordwise_encoding_matches_full_text_encoding(tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        unpack_token_ids(
            WordwiseEncoder.of(tokenizer).encode(pa.array(texts, pa.string()))
        )
        == expected
    )


def test_each_word_is_encoded_once_until_cache_is_full(monkeypatch):
    encoded_words = []
    encoder = WordwiseEncoder(
        lambda words: encoded_words.extend(words) or [list(w.encode()) for w in words]
    )
    encoded_words.clear()
    encoder.encode(pa.array(["x yy yy zz", "x zz"]))
    encoder.encode(pa.array(["x yy"]))
    assert encoded_words == ["x", " yy", " zz"]
    monkeypatch.setattr(vocabulary, "CACHE_BYTES", 100)
    for _ in range(2):
        assert unpack_token_ids(encoder.encode(pa.array(["x yy new"]))) == [
            list(b"x yy new")
        ]


def test_uncached_words_are_batched_into_few_tokenizer_inputs(tokenizer):
    text = "x ^ y^2" + "".join(f" word{n}" for n in range(5000))
    tokenizer_spy = Mock(wraps=tokenizer)
    encoded = WordwiseEncoder.of(tokenizer_spy).encode(pa.array([text]))
    assert unpack_token_ids(encoded) == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]
    assert (
        sum(
            len(call.args[0]) for call in tokenizer_spy.encode_batch_fast.call_args_list
        )
        < 100
    )


@pytest.mark.parametrize("sign_becomes", ["^", "a", "unknown", "", "a b"])
def test_token_ids_are_independent_of_separator_encoding(sign_becomes):
    word_tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "a": 1, "b": 2, "^": 3}, unk_token="?")
    )
    word_tokenizer.normalizer = normalizers.Replace("^", sign_becomes)
    word_tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    texts = ["b a c b!a ^ b^", "a b"]
    expected = [word_tokenizer.encode(text).ids for text in texts]
    assert (
        unpack_token_ids(WordwiseEncoder.of(word_tokenizer).encode(pa.array(texts)))
        == expected
    )


@pytest.mark.parametrize("cache_bytes", [0, 5000, 1 << 20])
def test_token_ids_are_independent_of_cache_state(tokenizer, monkeypatch, cache_bytes):
    monkeypatch.setattr(vocabulary, "CACHE_BYTES", cache_bytes)
    encoder = WordwiseEncoder.of(tokenizer)
    for texts in [TEXTS, [], [None], [generate_text(2, 500), *TEXTS[::-1]]]:
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert (
            unpack_token_ids(encoder.encode(pa.array(texts, pa.string()))) == expected
        )


def test_text_is_not_split_when_tokenizer_merges_across_spaces(spark):
    vocab = {token: token_id for token_id, token in enumerate(["?", "e", " ", "e "])}
    model = {"type": "BPE", "unk_token": "?", "vocab": vocab, "merges": [["e", " "]]}
    vocab_file = VocabularyFile("spanning.json", json.dumps({"model": model}).encode())
    assert unpack_token_ids(
        WordwiseEncoder.of(load_tokenizer(vocab_file)).encode(pa.array(["e e"]))
    ) == [[3, 1]]
    assert collect_by_id(
        count_tokens(documents(spark, ["e " * 5000]), vocab_file), "n_tokens"
    ) == {0: 5000}


@settings(deadline=None, database=None)
@given(text=TRICKY_TEXT)
def test_tree_reduction_matches_tiktoken(monoid, library_bpe, text):
    encoded = WordwiseEncoder(monoid.encode_texts).encode(pa.array([text]))
    assert unpack_token_ids(encoded) == [library_bpe.encode_ordinary(text)]


@settings(deadline=None, database=None)
@given(parts=st.tuples(*[st.text("aeinrst=é", max_size=30).map(str.encode)] * 3))
def test_join_is_associative_and_matches_full_text_encoding(monoid, parts):
    a, b, c = map(monoid.encode, parts)
    expected = monoid.encode(b"".join(parts))
    assert (
        monoid.join(monoid.join(a, b), c)
        == monoid.join(a, monoid.join(b, c))
        == expected
    )


def test_bpe_round_trip_on_edge_cases(spark, library_bpe):
    vocab_file = VocabularyFile.read(RANKS_FILE)
    texts = [*TEXTS, "twice", "twice"]
    docs_df = documents(spark, texts, [None] * len(texts)).selectExpr(
        "*", "1 token_ids", "2 decoded"
    )
    rows = decode_documents(encode_documents(docs_df, vocab_file), vocab_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = library_bpe.encode_ordinary(row.text or "")
        assert np.frombuffer(row.token_ids, TOKEN).tolist() == expected
        assert row.decoded == (row.text or "").encode()
    assert (
        decode_documents(
            encode_documents(documents(spark, []), vocab_file), vocab_file
        ).collect()
        == []
    )


def test_decoding_rejects_unknown_token_ids(spark):
    with pytest.raises(PythonException, match="not in the vocabulary"):
        df = spark.sql("SELECT X'FFFFFF00' AS token_ids")
        decode_documents(df, VocabularyFile.read(RANKS_FILE)).collect()


def test_token_counts_on_edge_cases(spark):
    vocab_file = VocabularyFile.read("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_proto=vocab_file.content)
    texts = [*TEXTS, "twice more", "twice more"]
    docs_df = documents(spark, texts, [None] * len(texts)).selectExpr(
        "*", "'x' AS n_tokens"
    )
    counts_df = count_tokens(docs_df, vocab_file, limit=2)
    rows = counts_df.withColumn(
        "finely_split", token_count(docs_df.text, vocab_file, 1, 64)
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_tokens = len(model.encode(row.text or ""))
        assert row.n_tokens == row.finely_split == n_tokens
        assert (row.n_bytes, row.over_limit) == (
            len((row.text or "").encode()),
            n_tokens > 2,
        )
    assert count_tokens(documents(spark, []), vocab_file).collect() == []


def test_token_counts_with_json_tokenizer(spark):
    vocab_file = VocabularyFile.read("byte_bpe_50k.json")
    encode = load_tokenizer(vocab_file).encode
    expected = {
        n: len(encode(t or "", add_special_tokens=False)) for n, t in enumerate(TEXTS)
    }
    assert (
        collect_by_id(count_tokens(documents(spark, TEXTS), vocab_file), "n_tokens")
        == expected
    )
