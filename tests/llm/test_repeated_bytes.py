import random
from os.path import commonprefix
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from martflow.llm import repeated_bytes
from martflow.llm.repeated_bytes import cut_repeated_bytes, remove_repeated_passages
from martflow.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.brute_force import remove_repeated_bytes, without_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    create_dirty_documents,
)


def assert_equals_brute_force(deduped_df, texts, min_bytes):
    rows = collect_by_id(deduped_df, "kept", "removed_spans")
    actual = {
        doc_id: (kept_bytes, list(map(tuple, spans)))
        for doc_id, (kept_bytes, spans) in rows.items()
    }
    assert actual == dict(enumerate(remove_repeated_bytes(texts, min_bytes)))


def assert_removal_equals_brute_force(deduped_df, texts, min_bytes, min_words):
    reference = enumerate(without_passages(texts, min_bytes, min_words))
    expected = {
        n: remaining if changed else texts[n]
        for n, (remaining, changed) in reference
        if remaining.strip() or not changed
    }
    assert collect_by_id(deduped_df, "text") == expected


@settings(deadline=None, database=None, max_examples=200)
@given(symbols=st.lists(st.integers(1, 3), max_size=60), times=st.integers(1, 5))
@example(symbols=random.Random(0).choices(range(1, 9), k=5000), times=1)
def test_suffix_array_and_lcp_match_naive_sort(symbols, times):
    text = bytes([*symbols * times, 0])
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    array = np.array(list(text), np.int32)
    suffix_order = suffix_array(array)
    assert suffix_order.tolist() == expected
    predecessors, lcp_lengths = permuted_lcp(array, suffix_order)
    for prev_start, start in zip(expected, expected[1:]):
        assert predecessors[start] == prev_start
        assert lcp_lengths[start] == len(
            commonprefix([text[prev_start:], text[start:]])
        )


def test_byte_dedup_matches_brute_force_on_edge_cases(spark):
    passage = generate_text("passage", 150)
    long_text = generate_text("long", 25_000)
    digits = "".join(random.Random(0).choices("0123456789", k=1300))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n * 7)} {passage[n:]} {generate_text(-n, 30)}"
            for n in range(1, 12)
        ),
        *(
            f"{marker}{digits[:399]}{marker}{digits[400:800]}{marker}"
            for marker in "xy"
        ),
        *(digits[800:1300], digits[800:1050], digits[1050:1300]),
        *("a" * 400, "b" * 401, "cd" * 3000, f"<{generate_text('period', 12) * 7}>"),
        long_text,
        long_text[100_000:170_000],
    ]
    docs = create_dirty_documents(spark, texts)
    deduped_df = cut_repeated_bytes(docs, shard_bytes=100_000)
    assert deduped_df.columns == [*docs.columns, "removed_spans", "kept"]
    assert_equals_brute_force(deduped_df, texts, 400)


def test_skewed_anchor_is_split_again_without_missing_repeats(spark, monkeypatch):
    monkeypatch.setattr(
        repeated_bytes, "_candidates", Mock(wraps=repeated_bytes._candidates)
    )
    passage = "a passage that every page has, in new surroundings"
    texts = [
        f"{generate_text(n, 6)} {passage} {generate_text(~n, 6)}" for n in range(200)
    ]
    assert_equals_brute_force(
        cut_repeated_bytes(documents(spark, texts), 32, 3000), texts, 32
    )
    assert repeated_bytes._candidates.call_count > 1


def test_removes_exact_duplicates_and_still_detects_their_excerpts(spark):
    excerpted, not_excerpted = (
        random.Random(n).randbytes(1000).hex() for n in range(2)
    )
    texts = [
        excerpted,
        excerpted,
        not_excerpted,
        not_excerpted,
        f"<{excerpted[700:1100]}>",
        f"[{excerpted[:399]}]",
    ]
    deduped_df = cut_repeated_bytes(documents(spark, texts), shard_bytes=2000)
    assert_equals_brute_force(deduped_df, texts, 400)


def test_passage_removal_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = generate_text("passage", 100)
    duplicate = generate_text("copy", 100)
    texts = [None, "", f"A{passage}é!", f"B{passage}è?", duplicate, duplicate, "clean"]
    docs = create_dirty_documents(spark, texts)
    deduped_df = remove_repeated_passages(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = {
        0: (None, None),
        1: ("", 0),
        2: ("A!", 2),
        3: ("B?", 2),
        6: ("clean", 5),
    }
    assert collect_by_id(deduped_df, "text", "n_chars") == expected


def test_word_and_byte_dedup_matches_brute_force(spark):
    def make_words(prefix, n_words, sep=" "):
        return sep.join(f"{prefix}{n}" for n in range(n_words))

    long_text = generate_text("long", 25_000)
    long_words = make_words("x" * 40, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{marker} {make_words('a', 49)} {marker} {make_words('é', 50)} {marker}"
            for marker in "<>"
        ),
        *(
            f"{generate_text(n, 9)} {make_words('b', 55, sep)} {n}"
            for n, sep in enumerate([" ", "\r\n", "\t"])
        ),
        *(
            make_words("c", 60),
            make_words("c", 30),
            make_words("c", 60).removeprefix(make_words("c", 30)),
        ),
        *(
            f"{n} {long_words} {make_words('d', 50, sep)} {n}"
            for n, sep in enumerate(["\n", "  "])
        ),
        *(
            f"({long_words})",
            f"{make_words('e', 50)} twice {make_words('e', 50)}",
            "f " * 50,
            "g " * 51,
        ),
        *(
            make_words("h", 50),
            f" {make_words('h', 50, '  ')} ",
            "< " + f"{make_words('i', 7)} " * 9 + ">",
        ),
        long_text,
        long_text[100_000:170_000].replace(" ", "\n"),
    ]
    deduped_df = remove_repeated_passages(
        create_dirty_documents(spark, texts), shard_bytes=100_000
    )
    assert_removal_equals_brute_force(deduped_df, texts, 400, 50)


def test_min_words_adds_passage_columns_without_changing_byte_dedup(spark):
    word_passage = " ".join(f"w{n}" for n in range(50))
    byte_passage = random.Random(0).randbytes(200).hex()
    texts = [
        *EDGE_CASE_TEXTS,
        f"A {word_passage} B{byte_passage}é!",
        f"C {word_passage} D",
        f"E{byte_passage}è?",
        word_passage,
        word_passage[3:],
    ]
    docs = create_dirty_documents(spark, texts)
    deduped_df = cut_repeated_bytes(docs, min_words=50)
    assert deduped_df.columns == [
        *docs.columns,
        "removed_spans",
        "kept",
        "passage_spans",
        "passage_kept",
    ]
    assert_equals_brute_force(deduped_df, texts, 400)
    end = 2 + len(word_passage)
    expected = [
        *((text or "", []) for text in EDGE_CASE_TEXTS),
        ("A  B!", [(2, end), (end + 2, end + 404)]),
        ("C  D", [(2, end)]),
        ("E?", [(1, 403)]),
        ("", [(0, len(word_passage))]),
        (word_passage[3:], []),
    ]
    assert collect_by_id(deduped_df, "passage_kept", "passage_spans") == dict(
        enumerate(expected)
    )


def test_removes_passage_when_whitespace_variants_exceed_shard_size(spark):
    rng = random.Random(0)
    words = "one notice that each page lays out in its own way".split()
    separators = [" ", "  ", "\n", "\t"]
    variants = [
        "".join(word + rng.choice(separators) for word in words) for _ in range(200)
    ]
    texts = [
        f"{generate_text(n, 6)} {variant}{generate_text(~n, 6)}"
        for n, variant in enumerate(variants)
    ]
    deduped_df = remove_repeated_passages(
        documents(spark, texts), shard_bytes=1000, min_words=6
    )
    assert_removal_equals_brute_force(deduped_df, texts, 400, 6)


def test_empty_input_returns_no_rows(spark):
    assert cut_repeated_bytes(documents(spark, [])).collect() == []


def test_rejects_too_small_min_bytes(spark):
    with pytest.raises(ValueError):
        cut_repeated_bytes(documents(spark, []), min_bytes=7)


def test_removes_entire_multi_megabyte_repeat(spark):
    text = random.Random(0).randbytes(1_000_000).hex()
    deduped_df = cut_repeated_bytes(documents(spark, [f"<{text}>", f"[{text}]"]))
    assert collect_by_id(deduped_df, "kept") == {0: b"<>", 1: b"[]"}
