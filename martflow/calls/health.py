"""Reliability and latency metrics for saved queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.calls.requests import has_known_environment, deduplicate_calls
from martflow.calls.responses import with_failure_flag
from martflow.functions.times import day_of
from martflow.operators.quantiles import distribution

# Clients time out after five minutes.
CALL_BUDGET_MS = 300_000
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY per group.
PERCENTILE_ACCURACY = 2000


def compute_daily_health(calls: DataFrame, saved_queries: DataFrame) -> DataFrame:
    """Compute daily call, failure and org counts and exact latency percentiles per saved query."""
    group_cols = ["sql_query_id", "call_date"]
    calls = calls.withColumn("call_date", day_of("started_at"))
    health = distribution(
        deduplicate_calls(with_failure_flag(calls)),
        group_cols,
        F.col("elapsed_ms"),
        counts={"n_calls": F.lit(True), "n_failed": F.col("failed")},
        percents={"p50_ms": 50, "p95_ms": 95},
    )
    org_counts = calls.groupBy(*group_cols).agg(
        F.count_distinct("org_id").alias("n_orgs")
    )
    return (
        health.join(org_counts, group_cols)
        .join(saved_queries, "sql_query_id")
        .select(
            *group_cols, "title", "n_calls", "n_failed", "n_orgs", "p50_ms", "p95_ms"
        )
    )


def estimate_latency(calls: DataFrame) -> DataFrame:
    """Estimate all-time latency percentiles per environment and query using bounded sketches."""
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        "elapsed_ms", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    timed_calls = calls.filter(has_known_environment()).dropna(
        subset=["sql_query_id", "elapsed_ms"]
    )
    return (
        deduplicate_calls(timed_calls)
        .groupBy("environment", "sql_query_id")
        .agg(
            F.count("*").alias("n_calls"),
            F.count_if(F.col("elapsed_ms") >= CALL_BUDGET_MS).alias("n_over_budget"),
            *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
