"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. That excludes a side just aggregated to one row per key, as most dimensions here are.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.session import HOT_KEY_MIN_ROWS, SHUFFLE_PARTITIONS

MAX_BROADCAST_ROWS = 100_000
MAX_HOT_KEYS = 1000
MAX_SALTS = 2048
# Expected number of sampled rows for a key at the minimum hot key size.
ROWS_SEEN_PER_HOT_KEY = 100


@dataclass(frozen=True)
class HotKeys:
    """Key columns and the hashes of key values with too many rows for one task.

    The hashes affect only partitioning. Results are the same for any set of hashes.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def holds_row(self) -> Column:
        return F.xxhash64(*self.columns).isin(*self.hashes)


def find_hot_keys(
    rows: DataFrame, *columns: str, max_rows: int | None = None
) -> HotKeys:
    """Estimate which keys, including null, would fill more than half of a shuffle partition.

    Runs one job that reads only the key columns, so pass a materialized table rather than an
    expensive transformation of it. Any key outside the top ``MAX_HOT_KEYS`` has under 0.1% of the
    rows. The job is skipped if ``max_rows``, an upper bound on rows per key, rules out hot keys.
    """
    min_rows = HOT_KEY_MIN_ROWS.of(rows.sparkSession)
    if max_rows is not None and max_rows < min_rows:
        return HotKeys(columns)
    fraction = min(1.0, ROWS_SEEN_PER_HOT_KEY / min_rows)
    top_counts = (
        rows.select(*columns)
        .sample(fraction=fraction, seed=0)
        .select(F.xxhash64(*columns).alias("hash"))
        .rollup("hash")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_rows * fraction)
        .orderBy(F.desc("n"), F.asc_nulls_first("hash"))
        .take(1 + MAX_HOT_KEYS)
    )
    if not top_counts:
        return HotKeys(columns)
    total, *keys = top_counts
    half_partition = total.n / SHUFFLE_PARTITIONS.of(rows.sparkSession) / 2
    return HotKeys(columns, tuple(key.hash for key in keys if key.n > half_partition))


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    hot_keys: HotKeys,
    spread_by: list[str],
    how: str = "left",
) -> DataFrame:
    """Join on ``hot_keys.columns`` to a dimension with few rows per key, salting hot keys.

    Supports left, inner, semi and anti joins. The salt is a hash of ``spread_by``, so partitioning
    is deterministic across task retries. Only dimension rows with hot keys are replicated.
    """
    if not hot_keys:
        return facts.join(dimension, list(hot_keys.columns), how)
    n_salts = min(4 * SHUFFLE_PARTITIONS.of(facts.sparkSession), MAX_SALTS)
    salts_per_key = F.when(hot_keys.holds_row(), n_salts).otherwise(1).cast("bigint")
    salted = facts.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), salts_per_key))
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted.join(replicated, [*hot_keys.columns, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    n_rows: int,
    on: list[str],
    spread_by: list[str],
) -> DataFrame:
    """Left join a dimension of ``n_rows`` fixed-width rows: broadcast if small, otherwise salt."""
    if n_rows <= MAX_BROADCAST_ROWS:
        return facts.join(F.broadcast(dimension), on, "left")
    return lookup_join(facts, dimension, find_hot_keys(facts, *on), spread_by)
