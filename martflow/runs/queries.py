"""Reports on runs, tasks and compute jobs, built from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.times import format_launch_date
from martflow.runs import readiness, schedule, tasks, timing
from martflow.sources.tables import read_table, read_tables


def launch_date_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted launch date that each run passes to its reload."""
    launch_date = format_launch_date(schedule.nominal_time()).alias("launch_date")
    return read_table(spark, data_dir, "workflow_runs").select("run_id", launch_date)


def run_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's launch date, stable job key and the number of runs sharing that key."""
    return schedule.run_keys(read_table(spark, data_dir, "workflow_runs"))


def missed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schedule ticks with no run. The scheduler does not backfill missed ticks."""
    return schedule.schedule_gaps(read_table(spark, data_dir, "workflow_runs"))


def run_start_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run start delays per workflow kind and day to detect scheduler lag."""
    return timing.start_delays(read_table(spark, data_dir, "workflow_runs"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started before an earlier run of the same workflow ended."""
    tables = read_tables(spark, data_dir, "workflow_runs", "task_runs", "query_calls")
    return timing.find_overlapping_runs(*tables)


def task_timeout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly task durations and timeout counts for session runs."""
    return timing.timeout_usage(read_table(spark, data_dir, "task_runs"))


def job_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each ephemeral compute job as ready, failed or timed out."""
    jobs = readiness.job_outcomes(read_table(spark, data_dir, "job_polls"))
    return jobs.select("job_id", "outcome", "attempt", "connect_url")


def job_startup_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize job outcomes and startup latency per cluster."""
    return readiness.startup_stats(read_table(spark, data_dir, "job_polls"))


def polling_budget_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs resolved at each of the 60 poll attempts to show if the limit could be lower."""
    return readiness.decisions_per_attempt(read_table(spark, data_dir, "job_polls"))


def poll_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count polls per cluster and job lifecycle phase."""
    return readiness.polls_per_phase(read_table(spark, data_dir, "job_polls"))


def teardown_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned compute jobs that were never torn down and may still be running."""
    return readiness.find_orphaned_jobs(
        *read_tables(spark, data_dir, "task_runs", "job_polls")
    )


def stage_barrier_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the straggler task and barrier wait time for each parallel stage."""
    return tasks.barrier_waits(read_table(spark, data_dir, "task_runs"))


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the critical path to each task, a lower bound on the run's duration."""
    return tasks.critical_paths(read_table(spark, data_dir, "task_runs"))


def task_failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all tasks downstream of each failed task within its run."""
    return tasks.failure_impact(read_table(spark, data_dir, "task_runs"))
