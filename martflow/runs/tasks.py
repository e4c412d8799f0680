"""Task-level analysis of barrier waits, critical paths and downstream failure impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import (
    EPOCH,
    MICROS_PER_SECOND,
    micros_between,
    seconds_between,
    timestamp,
)
from martflow.operators.dependencies import descendants, longest_paths

GRAPH_COLUMN_MAPPING = {
    "run_id": "graph",
    "task_name": "node",
    "upstream_tasks": "parents",
}


def barrier_waits(tasks: DataFrame) -> DataFrame:
    """Return each parallel stage's straggler and the total time other tasks waited for it.

    The wait time is ``max(end) * n_tasks - sum(end)``, which can be computed in a single
    aggregation.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    end_epoch = seconds_between(timestamp(EPOCH), end)
    n_tasks = F.count("*")
    return (
        tasks.filter(F.col("stage_name").isNotNull() & (end >= start))
        .select("run_id", "task_name", "stage_name", start, end)
        .distinct()
        .groupBy("run_id", "stage_name")
        .agg(
            n_tasks.alias("n_tasks"),
            F.min(F.struct(-end_epoch, "task_name"))["task_name"].alias("straggler"),
            seconds_between(F.min(start), F.max(end))
            .cast("double")
            .alias("stage_seconds"),
            (F.max(end_epoch) * n_tasks - F.sum(end_epoch))
            .cast("double")
            .alias("idle_seconds"),
        )
        .filter(F.col("n_tasks") >= 2)
    )


def critical_paths(tasks: DataFrame) -> DataFrame:
    """Compute the critical path to each task; null for tasks in or downstream of a cycle."""
    duration = F.greatest(
        micros_between(F.col("started_at"), F.col("ended_at")), F.lit(0)
    )
    nodes = tasks.select(
        *GRAPH_COLUMN_MAPPING, duration.alias("weight")
    ).withColumnsRenamed(GRAPH_COLUMN_MAPPING)
    return longest_paths(nodes).select(
        F.col("graph").alias("run_id"),
        F.col("node").alias("task_name"),
        F.col("depth").cast("int"),
        (F.col("length") / MICROS_PER_SECOND).alias("path_seconds"),
    )


def failure_impact(tasks: DataFrame) -> DataFrame:
    """Return all tasks downstream of each failed task and whether they ran despite the failure."""
    nodes = tasks.select(
        *GRAPH_COLUMN_MAPPING,
        F.col("task_state").eqNullSafe("failed").alias("is_origin"),
        F.col("started_at").isNotNull().alias("flag"),
    )
    return descendants(nodes.withColumnsRenamed(GRAPH_COLUMN_MAPPING)).select(
        F.col("graph").alias("run_id"),
        F.col("origin").alias("failed_task"),
        F.col("node").alias("affected_task"),
        F.col("hops").cast("int"),
        F.col("flag").alias("ran_anyway"),
    )
