"""Logical run times, job keys and schedule gap detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.times import (
    MICROS_PER_MINUTE,
    format_compact_timestamp,
    epoch_micros,
    floor_div,
    format_launch_date,
    from_epoch_micros,
)
from martflow.operators.ordered import max_before, with_running_aggregates
from martflow.operators.skew import find_hot_keys, lookup_join

# Name prefix for ephemeral compute jobs.
JOB_KEY_PREFIX = "hw-spark-worker-"


def nominal_time() -> Column:
    """Return ``logical_date`` or the legacy ``execution_date``, never the actual start time."""
    return F.coalesce("logical_date", "execution_date")


def filter_runs_by_kind(runs: DataFrame, kind: str) -> DataFrame:
    return runs.filter(F.col("workflow_kind") == kind)


def run_keys(runs: DataFrame, prefix: str = JOB_KEY_PREFIX) -> DataFrame:
    """Return each run's launch date, job key and the number of its workflow's runs with that key.

    The key is stable across retries of a run, so downstream tasks can look up the job by name.
    """
    key_cols = ["workflow_id", "run_key"]
    keyed = runs.withColumn(
        "run_key", F.concat(F.lit(prefix), format_compact_timestamp(nominal_time()))
    )
    collisions = (
        keyed.groupBy(*key_cols)
        .agg(F.count("run_key").alias("n"))
        .filter(F.col("n") > 1)
    )
    return lookup_join(
        keyed, collisions, find_hot_keys(keyed, *key_cols), ["run_id"]
    ).select(
        "run_id",
        format_launch_date(nominal_time()).alias("launch_date"),
        "run_key",
        F.when(F.col("run_key").isNotNull(), F.coalesce("n", F.lit(1))).alias(
            "n_same_key"
        ),
    )


def schedule_gaps(runs: DataFrame) -> DataFrame:
    """Find contiguous ranges of missed schedule ticks from the gaps between consecutive runs."""
    schedule_cols = ["workflow_id", "interval_minutes"]
    interval = F.col("interval_minutes").cast("bigint") * MICROS_PER_MINUTE
    tick = F.col("tick")
    previous_tick = F.col("previous")
    scheduled_runs = runs.filter(F.col("interval_minutes") > 0)
    ticks = scheduled_runs.select(
        *schedule_cols, epoch_micros(nominal_time()).alias("tick")
    )
    ordered = with_running_aggregates(
        ticks.filter(F.try_mod(tick, interval) == 0),
        find_hot_keys(scheduled_runs, *schedule_cols),
        ["tick"],
        previous=max_before("tick"),
    )
    return ordered.filter(tick - previous_tick > interval).select(
        *schedule_cols,
        from_epoch_micros(previous_tick + interval).alias("first_missed_at"),
        from_epoch_micros(tick - interval).alias("last_missed_at"),
        (floor_div(tick - previous_tick, interval) - 1).alias("n_missed"),
    )
