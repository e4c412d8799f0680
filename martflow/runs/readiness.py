"""Derive the readiness of ephemeral compute jobs from their status polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import as_string, with_json_object
from martflow.functions.text import null_if_empty
from martflow.functions.times import micros_between
from martflow.operators.quantiles import duration_distribution

# Poll limit per job, the only usable status, and the statuses a job cannot recover from.
MAX_ATTEMPTS = 60
RUNNING = "RUNNING"
TERMINAL_STATUSES = ("ERROR", "DONE", "CANCELLED", "CANCELLING")

READY = "ready"
FAILED = "failed"
TIMED_OUT = "timed_out"


def with_status(polls: DataFrame) -> DataFrame:
    """Replace the payload with ``is_readable`` and its top-level ``status`` and ``connect_url``."""
    job = F.col("job")
    status_columns = {
        "is_readable": job.isNotNull(),
        "status": as_string(job["status"]),
        "connect_url": null_if_empty(as_string(job["connect_url"])),
    }
    parsed = with_json_object(
        polls, "job", "payload", "status variant, connect_url variant"
    )
    return parsed.withColumns(status_columns).drop("job", "payload")


def with_decision(polls: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Add ``is_ready``: true if the job is ready, false if it failed, null if still unresolved.

    A job that finishes before a client connects to it counts as failed.
    """
    status = F.col("status")
    is_ready = F.when(
        (status == RUNNING) & F.col("connect_url").isNotNull(), True
    ).when(status.isin(*TERMINAL_STATUSES) | ~F.col("is_readable"), False)
    within_limit = F.col("attempt").between(1, max_attempts)
    return with_status(polls).withColumn("is_ready", F.when(within_limit, is_ready))


def outcome_name(is_ready: Column, default: Column | str = TIMED_OUT) -> Column:
    return F.when(is_ready, READY).when(~is_ready, FAILED).otherwise(default)


def job_outcomes(polls: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return each job's outcome at its first conclusive poll, with its cluster and startup time."""
    is_ready = F.col("is_ready")
    conclusive_attempt = F.when(is_ready.isNotNull(), F.col("attempt"))

    def get_value_if_ready(column: str) -> Column:
        return F.min_by(F.when(is_ready, F.col(column)), conclusive_attempt)

    first_polled_at = F.min_by("polled_at", "attempt")
    return (
        with_decision(polls, max_attempts)
        .groupBy("job_id")
        .agg(
            outcome_name(F.min_by(is_ready, conclusive_attempt)).alias("outcome"),
            F.min(conclusive_attempt).alias("attempt"),
            get_value_if_ready("connect_url").alias("connect_url"),
            F.min_by("cluster_name", "attempt").alias("cluster_name"),
            micros_between(first_polled_at, get_value_if_ready("polled_at")).alias(
                "startup_micros"
            ),
        )
    )


def startup_stats(polls: DataFrame) -> DataFrame:
    """Return per-cluster outcome counts and exact startup time percentiles for ready jobs."""
    return duration_distribution(
        job_outcomes(polls),
        ["cluster_name"],
        F.col("startup_micros"),
        counts={
            f"n_{name}": F.col("outcome") == name for name in (READY, FAILED, TIMED_OUT)
        },
        percents={"p50_seconds": 50, "p95_seconds": 95},
    )


def find_orphaned_jobs(tasks: DataFrame, polls: DataFrame) -> DataFrame:
    """Return runs that created a job but never tore it down, with the job's last known status."""
    is_teardown = F.col("task_name") == "teardown"
    succeeded = F.col("task_state").eqNullSafe("success")
    teardown_problem = (
        F.when(~F.bool_or(is_teardown), "missing")
        .when(F.bool_or(is_teardown & F.col("task_state").isNull()), "not_run")
        .when(~F.bool_or(is_teardown & succeeded), "failed")
    )
    runs_without_teardown = (
        tasks.filter(F.col("task_name").isin("create", "teardown"))
        .groupBy("run_id")
        .agg(
            F.when(F.bool_or(~is_teardown & succeeded), teardown_problem).alias(
                "problem"
            )
        )
        .filter(F.col("problem").isNotNull())
    )
    latest_polls = polls.groupBy("run_id").agg(
        F.max(F.struct("polled_at", "job_id", "attempt", "payload")).alias("poll")
    )
    orphans = runs_without_teardown.join(latest_polls, "run_id", "left").select(
        "run_id", "problem", "poll.*"
    )
    return with_status(orphans).select(
        "run_id",
        "problem",
        "job_id",
        F.col("polled_at").alias("last_polled_at"),
        F.col("status").alias("last_status"),
        (~F.col("status").isin(*TERMINAL_STATUSES).eqNullSafe(True)).alias(
            "maybe_alive"
        ),
    )


def decisions_per_attempt(
    polls: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Count the jobs resolved as ready or failed at each poll attempt up to ``max_attempts``."""
    attempts = polls.sparkSession.range(max_attempts).select(
        (F.col("id") + 1).cast("int").alias("attempt")
    )
    counts = (
        F.count_if(F.col("outcome") == name).alias(f"n_{name}")
        for name in (READY, FAILED)
    )
    counts_by_attempt = (
        job_outcomes(polls, max_attempts).groupBy("attempt").agg(*counts)
    )
    return attempts.join(counts_by_attempt, "attempt", "left").fillna(0)


def polls_per_phase(polls: DataFrame) -> DataFrame:
    """Count distinct polls per cluster and job lifecycle phase."""
    phases = [
        ("QUEUED", "starting"),
        ("PENDING", "starting"),
        (RUNNING, "running"),
        *((status, "over") for status in TERMINAL_STATUSES),
    ]
    lookup = polls.sparkSession.createDataFrame(phases, ["status", "phase"])
    return (
        with_status(polls)
        .join(F.broadcast(lookup), "status", "left")
        .groupBy(
            "cluster_name", F.coalesce("phase", F.lit("unrecognised")).alias("phase")
        )
        .agg(F.count_distinct("job_id", "attempt").alias("n_polls"))
    )
