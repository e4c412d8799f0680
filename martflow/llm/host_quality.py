"""Document-level and host-level quality filtering, using only built-in Spark expressions.

Spam and boilerplate cluster by host, so a page that passes every rule is still suspect if most
pages on its host fail. The failure rates of small hosts are noisy, so they are shrunk towards a
beta prior fitted to all hosts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.documents import WORD, wrap_rows, let, text_or_empty, extract_words
from martflow.operators.skew import broadcast_or_salted_join
from martflow.sources.scratch import ScratchSpace, materialize

SYMBOL = "[#*$%&|<>]"
WINDOW_WORDS = 3
# Captures the host of a URL, or a bare host or source name, without user, port or leading "www.".
HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    The first two are base rules, which reject a document outright. Failing any document rule
    counts towards the host's failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def fails_base(self) -> Column:
        n_words = F.col("n_words")
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def fails_any(self) -> Column:
        n_words = F.col("n_words")
        return (
            self.fails_base()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_dup_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(
                *(bound * n_words for bound in self.mean_word_length)
            )
        )


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over failure rates, parameterized by mean and weight (alpha + beta)."""

    mean: float
    weight: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> "BetaPrior":
        """Fit by the method of moments, correcting for sampling variance (Kleinman, 1973).

        Hosts are weighted equally, so a very large host does not dominate the prior.
        """
        rate = F.col("n_failed") / F.col("n_docs")
        mean, variance, sampling_noise = host_stats.agg(
            F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
        ).first()
        if not variance or sampling_noise == 1:
            return cls(mean or 0.0, MAX_PRIOR_WEIGHT)
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        weight = 1 / correlation - 1 if correlation > 0 else MAX_PRIOR_WEIGHT
        return cls(mean, min(max(weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT))

    def shrink(self, n_failed: Column, n_docs: Column) -> Column:
        return (n_failed + self.mean * self.weight) / (n_docs + self.weight)


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_signals``, ``base_failed``, ``kept`` and host result.

    ``origin`` names the column containing a URL or host. A document is kept unless it fails a base
    rule or its host is rejected; a value equal to a threshold passes. Null and empty texts have no
    words and fail, and long texts are not truncated. A document with a null or blank origin has no
    host and is evaluated on its own. Duplicate rows and null ids are evaluated and counted like any
    other row, other columns are ignored, and empty input returns no rows.
    """
    evaluated = _apply_quality_rules(
        docs.select("doc_id", "text", F.col(origin).alias("origin")), rules
    )
    return evaluated.drop("failed")


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), origin: str = "source"
) -> DataFrame:
    """Return the rows ``evaluate_documents`` keeps, preserving all columns regardless of name."""
    rows = wrap_rows(
        docs, doc_id=F.col("doc_id"), text=F.col("text"), origin=F.col(origin)
    )
    return _apply_quality_rules(rows, rules).filter("kept").select("row.*")


def evaluate_hosts(doc_metrics: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate ``(host, failed)`` rows into a failure rate and rejection flag per host.

    A host is rejected if its smoothed rate exceeds both ``max_failure_rate`` and the mean rate
    across hosts, so the prior alone never causes a rejection.
    """
    counts = F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")
    host_stats = materialize(
        doc_metrics.filter(F.isnotnull("host")).groupBy("host").agg(*counts)
    )
    prior = BetaPrior.fit(host_stats)
    # Round so that results do not depend on the order in which Spark summed the moments.
    rate = F.round(prior.shrink(F.col("n_failed"), F.col("n_docs")), 9)
    is_rejected = rate > max(max_failure_rate, round(prior.mean, 9))
    return host_stats.withColumns(
        {"host_failure_rate": rate, "host_rejected": is_rejected}
    )


def text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules.

    ``word_chars`` counts code points in words, ``n_lines`` counts lines containing a word,
    ``n_dup_lines`` counts those that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by a repeated word trigram.
    """
    lines_with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_signals(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            [count.cast("long").alias(name) for name, count in counts.items()]
        )

    return let(
        extract_words(text),
        lambda words: let(lines_with_words, lambda lines: build_signals(words, lines)),
    )


def _apply_quality_rules(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Replace ``text`` and ``origin`` with signals and rule results, computing signals once."""
    host = F.nullif(
        F.regexp_extract(F.lower(F.col("origin").cast("string")), HOST, 1), F.lit("")
    )
    signals = F.inline(F.array(text_signals(text_or_empty())))
    doc_metrics = materialize(
        rows.select("*", signals, host.alias("host")).drop("text", "origin")
    )
    failure_flags = {"base_failed": rules.fails_base(), "failed": rules.fails_any()}
    doc_metrics = doc_metrics.withColumns(failure_flags)

    # Hash the join key to bound the row size of the host results, however long a host name is.
    join_key = F.md5("host").alias("host_key")
    host_results = evaluate_hosts(doc_metrics, rules.max_host_failure_rate)
    host_results, n_hosts = ScratchSpace(rows.sparkSession).keep_counted(
        host_results.select(join_key, "host_failure_rate", "host_rejected")
    )
    return (
        broadcast_or_salted_join(
            doc_metrics.select("*", join_key),
            host_results,
            n_hosts,
            ["host_key"],
            ["doc_id"],
        )
        .drop("host_key")
        .withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted as longs, with the hash in the high bits and the start index in the low bits.
    Only those with matching hashes are compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + k) for k in range(WINDOW_WORDS)]

    def decode_ngram(code: Column) -> Column:
        start = code.bitwiseAND((1 << 32) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    codes = F.transform(
        starts, lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _filter_duplicate_items(codes, lambda code: F.shiftright(code, 32))
    repeated = _filter_duplicate_items(
        F.transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    covered = F.transform(
        repeated, lambda ngram: F.sequence(ngram.start, ngram.start + WINDOW_WORDS - 1)
    )
    n_covered = F.size(F.array_distinct(F.flatten(covered)))
    return F.when(F.size(words) > WINDOW_WORDS, n_covered).otherwise(0)


def _filter_duplicate_items(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def is_duplicate(sorted_items: Column, item: Column, index: Column) -> Column:
        return key(item).isin(
            key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
        )

    return let(
        F.sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items, lambda item, index: is_duplicate(sorted_items, item, index)
        ),
    )
