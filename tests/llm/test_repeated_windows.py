import random

import pyarrow as pa
import pytest

from martflow.llm import queries, window_exchange
from martflow.llm.repeated_windows import (
    remove_repeated_windows,
    longest_repeat_lengths,
)
from martflow.llm.spec_sql import TEXTS_WITHOUT_REPEATED_WINDOWS
from martflow.llm.window_exchange import WindowSearchLevel
from tests.llm.brute_force import remove_repeated_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    create_dirty_documents,
)
from tests.support import assert_same_table, query_duckdb


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


@pytest.mark.parametrize("size", [20, 7])
def test_window_dedup_matches_brute_force_on_edge_cases(spark, monkeypatch, size):
    monkeypatch.setattr("martflow.llm.documents.MAX_TASKS", 2)
    rng = random.Random(0)
    passage = generate_text("passage", 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n % 40)} {passage} {generate_text(-n, 9)}"
            for n in range(30)
        ),
        *(make_numbered_words(0, n) for n in (size - 1, size - 1, size, size + 1)),
        *(" ".join(rng.choices("ab", k=400)) for _ in range(5)),
        passage.replace(" ", " \n\t"),
        "again " * 30_000,
        generate_text("long", 20_000),
    ]
    docs = create_dirty_documents(spark, texts)
    deduped_df = remove_repeated_windows(docs, size, bucket_windows=20_000)
    assert deduped_df.columns == [*docs.columns, "n_removed"]
    rows = collect_by_id(deduped_df, "text", "n_removed", "n_chars", "starts")
    assert len(rows) == len(texts)
    for doc_id, (expected_words, n_removed) in enumerate(
        remove_repeated_words(texts, size)
    ):
        text, *other_values = rows[doc_id]
        assert (text or "").encode().split() == expected_words
        assert other_values == [
            n_removed,
            None if text is None else len(text),
            "theirs",
        ]
        assert n_removed or text == texts[doc_id]


@pytest.mark.parametrize("texts", [[], [None, make_numbered_words(0, 50)]])
def test_texts_without_repeated_windows_are_unchanged(spark, texts):
    assert collect_by_id(
        remove_repeated_windows(documents(spark, texts)), "text"
    ) == dict(enumerate(texts))


def test_window_length_doubles_until_no_candidates_remain(spark):
    texts = [
        make_numbered_words(0, 100),
        make_numbered_words(55, 100),
        make_numbered_words(0, 12),
        make_numbered_words(200, 300),
        None,
    ]
    assert collect_by_id(
        longest_repeat_lengths(documents(spark, texts), 10), "n_words"
    ) == {0: 40, 1: 40, 2: 10}


def test_hot_window_is_sent_once_per_batch_and_merging_keeps_first_occurrence(
    monkeypatch,
):
    monkeypatch.setattr(window_exchange, "FOLD_WINDOWS", 1)
    level = WindowSearchLevel(length=2, n_buckets=1, exact=True, spare_first=True)
    doc_ids = [5, 4], [1, 0], [2, 3]
    batches = [pa.record_batch({"doc_id": ids, "text": ["a b"] * 2}) for ids in doc_ids]
    shuffle_batches = list(level.send(batches))
    assert sum(len(batch) - batch["keys"].null_count for batch in shuffle_batches) == 3
    duplicates = pa.Table.from_batches(level.receive(shuffle_batches))
    assert sorted(duplicates["doc_id"].to_pylist()) == [1, 2, 3, 4, 5]


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    expected = query_duckdb(data_dir, TEXTS_WITHOUT_REPEATED_WINDOWS)
    assert_same_table(queries.substring_dedup(spark, str(data_dir)).toArrow(), expected)
