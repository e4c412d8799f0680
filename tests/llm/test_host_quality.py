import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from martflow.llm.host_quality import BetaPrior, filter_documents, evaluate_documents
from martflow.operators import skew
from tests.llm.brute_force import compute_quality_signals
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_signals_match_brute_force_on_edge_cases(spark):
    numbers = [str(n) for n in range(100)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(numbers[:n]) for n in (3, 49, 50)),
        *(" ".join(numbers[:75] + numbers[:n]) for n in (25, 26)),
        *("a a a a", "ab c d x a bc d", "x\n\n \nx\nx\r\n \n# <a> | 5% & $*"),
        " ".join(random.Random(0).choices("abcdefgh", k=300)),
        generate_text("long", 60_000),
        "again " * 60_000,
    ]
    expected = {n: compute_quality_signals(text or "") for n, text in enumerate(texts)}
    assert (
        collect_by_id(evaluate_documents(documents(spark, texts)), *SIGNAL_COLUMNS)
        == expected
    )


@pytest.mark.parametrize("max_broadcast_rows", [100, 0])
def test_rejects_hosts_only_with_sufficient_evidence(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    # (passing, failing) document counts for each synthetic source.
    source_counts = {f"good{n}.example": (20, n % 4) for n in range(12)}
    source_counts |= {
        "https://WWW.Spam.example:8080/a?b": (2, 15),
        "spam.example": (0, 15),
    }
    source_counts |= {"small.example": (1, 1), None: (1, 20), " ": (1, 20)}
    rows = [
        (generate_text(n, 60) if n < n_passed else "too short", source)
        for source, (n_passed, n_failed) in source_counts.items()
        for n in range(n_passed + n_failed)
    ]
    texts, sources = map(list, zip(*rows))
    docs = with_conflicting_columns(
        documents(spark, texts, [None] * len(rows), sources)
    )
    filtered_df = filter_documents(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = {
        source: n_passed
        for source, (n_passed, _) in source_counts.items()
        if "spam" not in str(source).lower()
    }
    assert Counter(row.source for row in filtered_df.collect()) == expected


def test_beta_prior_recovers_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 200, 3000)
    hosts = pa.table(
        {"n_docs": n_docs, "n_failed": rng.binomial(n_docs, rng.beta(4, 16, 3000))}
    )
    prior = BetaPrior.fit(spark.createDataFrame(hosts))
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 20), rel=0.2)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(documents(spark, [])).collect() == []
