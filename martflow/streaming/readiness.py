"""Readiness tracking for temporary compute jobs from a stream of status polls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.runs.readiness import MAX_ATTEMPTS, TIMED_OUT, outcome_name, with_decision
from martflow.sources.snapshot_table import shard_by_id_range
from martflow.sources.warehouse import Warehouse
from martflow.streaming.job import StreamJob

STATE_SCHEMA = (
    "job_id bigint, decision struct<attempt: int, is_ready: boolean>, last_attempt int"
)


class JobReadiness(StreamJob):
    """Tracks the earliest poll attempt that determines each job's outcome.

    A late-arriving poll with a lower attempt number can still change the result.
    """

    name = "job_readiness"
    inputs = ("job_polls",)

    def __init__(self, warehouse: Warehouse, max_attempts: int = MAX_ATTEMPTS):
        super().__init__(warehouse)
        self._max_attempts = max_attempts
        shard_by = shard_by_id_range(warehouse.spark, "job_id")
        self.table = warehouse.snapshot_table(self.name, STATE_SCHEMA, shard_by)

    def transform(self, polls: DataFrame) -> DataFrame:
        decision = F.when(
            F.col("is_ready").isNotNull(), F.struct("attempt", "is_ready")
        )
        return with_decision(polls, self._max_attempts).select(
            "job_id", decision.alias("decision"), F.col("attempt").alias("last_attempt")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.accumulate(
            batch_df, ["job_id"], batch_id, decision=F.min, last_attempt=F.max
        )

    def result(self) -> DataFrame:
        attempts_exhausted = F.col("last_attempt") >= self._max_attempts
        fallback_outcome = F.when(attempts_exhausted, TIMED_OUT).otherwise("waiting")
        return self.table.read().select(
            "job_id",
            outcome_name(F.col("decision.is_ready"), fallback_outcome).alias("outcome"),
            "decision.attempt",
            "last_attempt",
        )
