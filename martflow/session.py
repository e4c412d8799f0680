"""Spark session setup, library settings and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
# Keys below this row count are never split across tasks, regardless of their share of the table.
HOT_KEY_MIN_ROWS = Setting("spark.martflow.hotKey.minRows", 10_000)
# Maximum edges per graph to process in a single task. Larger graphs are processed with joins.
GRAPH_MAX_TASK_LINKS = Setting("spark.martflow.graph.maxTaskLinks", 100_000)
# New keyed tables store 2 ** bits consecutive IDs per shard. Aim for a few thousand shards total.
SHARD_ID_BITS = Setting("spark.martflow.shard.idBits", 22)

SESSION_DEFAULTS = {
    # Saved SQL statements from other engines use ANSI double-quoted identifiers.
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    # Streams and backfills reuse plans that generate more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("martflow")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map=SESSION_DEFAULTS | (options or {})).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def session_options(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily override session options, restoring the previous values on exit."""
    current = {key: spark.conf.get(key, None) for key in options}
    previous = {key: value for key, value in current.items() if value != options[key]}
    try:
        for key in previous:
            spark.conf.set(key, options[key])
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_in_parallel(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run one Spark job per item in a thread pool, inheriting the caller's job group and tags."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_jobs_in_parallel(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results."""
    return run_in_parallel(spark, lambda job: job(), jobs)
