"""Analysis of run start delays, task timeouts and overlapping runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import (
    MICROS_PER_MINUTE,
    day_of,
    micros_between,
    seconds_between,
    start_of_week,
)
from martflow.operators.ordered import max_before, with_running_aggregates
from martflow.operators.quantiles import duration_distribution
from martflow.operators.skew import find_hot_keys
from martflow.runs.schedule import nominal_time

# Execution timeout in minutes for each task of a session run.
SESSION_TIMEOUTS = {"create": 5, "poll": 12, "script": 15, "teardown": 5}
DURATION_PERCENTILES = {"p50_seconds": 50, "p95_seconds": 95}


def start_delays(runs: DataFrame) -> DataFrame:
    """Summarize the delay from nominal time to actual start, per workflow kind and day.

    A run is overdue if it starts at or after its workflow's next schedule tick.
    """
    delay = micros_between(nominal_time(), F.col("started_at"))
    interval = F.col("interval_minutes").cast("bigint") * MICROS_PER_MINUTE
    return duration_distribution(
        runs.filter(nominal_time().isNotNull()).withColumn(
            "run_date", day_of("started_at")
        ),
        ["workflow_kind", "run_date"],
        delay,
        counts={
            "n_runs": F.lit(True),
            "n_overdue": (interval > 0) & (delay >= interval),
        },
        percents=DURATION_PERCENTILES,
    )


def timeout_usage(
    tasks: DataFrame, timeouts: Mapping[str, int] = SESSION_TIMEOUTS
) -> DataFrame:
    """Return weekly duration percentiles and timeout counts for each task in ``timeouts``.

    All started tasks are counted. Tasks with no end time (possibly hung or killed) and tasks
    that end before they start have no duration and are reported in separate counts.
    """
    timeout_minutes = F.map_from_arrays(
        F.lit(list(timeouts)), F.lit(list(timeouts.values()))
    )
    timeout_micros = (
        timeout_minutes[F.col("task_name")].cast("bigint") * MICROS_PER_MINUTE
    )
    start = F.col("started_at")
    end = F.col("ended_at")
    counts = {
        "n_tasks": F.lit(True),
        "n_timed_out": micros_between(start, end) >= timeout_micros,
        "n_without_end": end.isNull(),
        "n_end_before_start": end < start,
    }
    started_tasks = (
        tasks.filter(F.col("task_name").isin(*timeouts) & start.isNotNull())
        .dropDuplicates(["run_id", "task_name"])
        .withColumn("week_start", start_of_week(day_of("started_at")))
    )
    duration = F.when(end >= start, micros_between(start, end))
    group_cols = ["task_name", "week_start"]
    return duration_distribution(
        started_tasks, group_cols, duration, counts, DURATION_PERCENTILES
    )


def find_overlapping_runs(
    runs: DataFrame, tasks: DataFrame, calls: DataFrame
) -> DataFrame:
    """Find runs that started while an earlier run of the same workflow was still active.

    A run ends when its last logged task or call ends. Each run is compared only with the earlier
    run that ends last, so n overlapping runs produce O(n) rows instead of one row per pair.
    """
    call_end = F.timestamp_add("MILLISECOND", F.col("elapsed_ms"), F.col("started_at"))
    end_times = (
        tasks.select("run_id", "ended_at")
        .unionByName(calls.select("run_id", call_end.alias("ended_at")))
        .groupBy("run_id")
        .agg(F.max("ended_at").alias("ended_at"))
    )
    ordered = with_running_aggregates(
        runs.select("run_id", "workflow_id", "started_at").join(
            end_times, "run_id", "left"
        ),
        find_hot_keys(runs, "workflow_id"),
        ["started_at", "run_id"],
        active=max_before(F.struct("ended_at", "run_id")),
    )
    early_by_seconds = seconds_between(F.col("started_at"), F.col("active.ended_at"))
    return ordered.filter(early_by_seconds > 0).select(
        "run_id",
        "workflow_id",
        F.col("active.run_id").alias("active_run_id"),
        early_by_seconds.cast("double").alias("early_by_seconds"),
    )
