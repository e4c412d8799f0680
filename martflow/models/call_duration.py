"""Predict a call's expected duration from its query, environment and time of day.

Log duration is modelled by ridge regression with one effect per query, environment (``place``),
hour and call type (``kind``), so the effects are multiplicative. Spark aggregates the normal
equations, whose size is bounded by the feature cardinalities.
"""

import math
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.calls.requests import ENVIRONMENTS, deduplicate_calls, param_value
from martflow.calls.responses import is_http_success
from martflow.sources.scratch import ScratchSpace

SLOW_FACTOR = 3
# Expected duration when there is no training data.
PRIOR_MS = 1000
RIDGE_PENALTY = 0.1

N_QUERY_BUCKETS = 16_381
# Cardinalities of the context (non-query) features. "kind" is the fallback for unseen queries.
FEATURE_CARDINALITIES = {"place": 1 + len(ENVIRONMENTS), "hour": 24, "kind": 2}
FEATURE_COMBINATIONS = list(product(*map(range, FEATURE_CARDINALITIES.values())))


def timed_calls(calls: DataFrame) -> DataFrame:
    """Return deduplicated successful calls, whose duration reflects the query and not a timeout."""
    successful = calls.filter(is_http_success() & (F.col("elapsed_ms") > 0))
    return deduplicate_calls(
        successful.withColumn("is_reload", param_value("launch_date").isNotNull())
    )


def _features() -> dict[str, Column]:
    return {
        "query": F.pmod(F.xxhash64("sql_query_id"), F.lit(N_QUERY_BUCKETS)),
        "place": F.zeroifnull(
            F.array_position(F.lit(list(ENVIRONMENTS)), F.col("environment"))
        ),
        "hour": F.hour("started_at"),
        "kind": F.col("is_reload").cast("int"),
    }


def train(calls: DataFrame, model_path: str) -> None:
    """Fit on ``timed_calls`` output and save the effects as two small tables under a new path."""
    # Counts and decimal sums are deterministic regardless of task completion order.
    log_ms = F.ln("elapsed_ms").cast("decimal(18,12)")
    grouped = calls.withColumns(_features()).groupBy("query", *FEATURE_CARDINALITIES)
    sums = F.sum("n"), F.sum("total").cast("double")
    level_counts = [
        F.expr(f"sum(if({f} = {v}, n, 0))")
        for f, n in FEATURE_CARDINALITIES.items()
        for v in range(n)
    ]
    with ScratchSpace(calls.sparkSession) as scratch:
        grouped = scratch.keep(
            grouped.agg(F.count("*").alias("n"), F.sum(log_ms).alias("total"))
        )
        query_stats = _collect_matrix(
            grouped.groupBy("query").agg(*sums, *level_counts)
        )
        context_stats = _collect_matrix(
            grouped.groupBy(*FEATURE_CARDINALITIES).agg(*sums)
        )

    query_effects, context_effects = _solve_ridge(query_stats, context_stats)
    tables = {
        "queries": {
            "query": query_stats[:, 0].astype(int),
            "query_effect": query_effects,
        },
        "situations": {
            **dict(zip(FEATURE_CARDINALITIES, np.array(FEATURE_COMBINATIONS).T)),
            "effect": context_effects,
        },
    }
    for name, columns in tables.items():
        calls.sparkSession.createDataFrame(pa.table(columns)).write.parquet(
            f"{model_path}/{name}"
        )


def predict(calls: DataFrame, model_path: str) -> DataFrame:
    """Score calls with the saved model, adding ``expected_ms`` and an ``is_slow`` flag."""
    read_parquet = calls.sparkSession.read.parquet
    expected_ms = F.exp(F.col("effect") + F.zeroifnull("query_effect"))
    return (
        calls.withColumns(_features())
        .join(F.broadcast(read_parquet(f"{model_path}/queries")), "query", "left")
        .join(
            F.broadcast(read_parquet(f"{model_path}/situations")),
            list(FEATURE_CARDINALITIES),
        )
        .select(*calls.columns, expected_ms.alias("expected_ms"))
        .withColumn("is_slow", F.col("elapsed_ms") > SLOW_FACTOR * F.col("expected_ms"))
    )


def _collect_matrix(df: DataFrame) -> np.ndarray:
    return np.array(sorted(df.collect()), float).reshape(-1, len(df.columns))


def _one_hot(contexts: np.ndarray) -> np.ndarray:
    values = contexts.astype(int).T
    return np.hstack(
        [
            np.eye(n)[feature]
            for n, feature in zip(FEATURE_CARDINALITIES.values(), values)
        ]
    )


def _solve_ridge(
    query_stats: np.ndarray, context_stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the ridge normal equations and return the query and context effects.

    The query block is diagonal. Eliminating it (Schur complement) leaves one equation per context
    feature level.
    """
    design, (n, total) = _one_hot(context_stats), context_stats[:, -2:].T
    mean = total.sum() / n.sum() if len(n) else math.log(PRIOR_MS)
    query_diag = query_stats[:, 1] + RIDGE_PENALTY
    residual_sums = query_stats[:, 2] - mean * query_stats[:, 1]
    cross_counts = query_stats[:, 3:]
    gram = (
        design.T * n @ design
        + RIDGE_PENALTY * np.eye(design.shape[1])
        - cross_counts.T / query_diag @ cross_counts
    )
    effects = np.linalg.solve(
        gram,
        design.T @ (total - mean * n) - cross_counts.T / query_diag @ residual_sums,
    )
    return (residual_sums - cross_counts @ effects) / query_diag, mean + _one_hot(
        np.array(FEATURE_COMBINATIONS)
    ) @ effects
