"""Streaming aggregations over the call log."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.calls.failures import failed_requests
from martflow.calls.reloads import PARTITION_KEY, filter_partition_calls
from martflow.calls.requests import has_known_environment
from martflow.calls.responses import with_failure_flag
from martflow.functions.times import epoch_micros, floor_div
from martflow.sources.scratch import ScratchSpace
from martflow.sources.snapshot_table import shard_by_hash, shard_by_month
from martflow.sources.warehouse import Warehouse
from martflow.streaming.job import StreamJob, deduplicate_stream

HEALTH_SCHEMA = (
    "environment string, window_start timestamp_ntz, n_calls bigint, n_failed bigint"
)
EPISODES_SCHEMA = """
    org_id bigint, environment string, first_failure_at timestamp_ntz,
    last_failure_at timestamp_ntz, n_failures bigint, n_network bigint"""
LEDGER_SCHEMA = """
    org_id bigint, environment string, sql_query_id string, launch_date string,
    last_call struct<started_at: timestamp_ntz, call_id: bigint, failed: boolean>,
    last_success_at timestamp_ntz"""


class CallHealth(StreamJob):
    """Counts calls and failures per environment in sliding 15-minute windows.

    A window is flagged as an alert when more than half of its calls, and at least two, fail.
    """

    name = "call_health"
    inputs = ("query_calls",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.snapshot_table(
            self.name, HEALTH_SCHEMA, shard_by_month("window_start")
        )

    def transform(self, calls: DataFrame) -> DataFrame:
        flagged_calls = with_failure_flag(calls.filter(has_known_environment()))
        return deduplicate_stream(
            flagged_calls, "call_id", "environment", "started_at", "failed"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        increments = batch_df.select(
            "environment",
            F.window("started_at", "15 minutes", "5 minutes")["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("n_calls"),
            F.col("failed").cast("int").alias("n_failed"),
        )
        self.table.accumulate(increments, ["environment", "window_start"], batch_id)

    def result(self) -> DataFrame:
        n_failed = F.col("n_failed")
        is_alert = (n_failed >= 2) & (n_failed * 2 > F.col("n_calls"))
        return self.table.read().withColumn("is_alert", is_alert)


def merge_episodes(episodes: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each caller's failures by merging episodes that are at most ``gap`` apart.

    An input row is an episode or a single failure. Rows that start in the same ``gap``-sized time
    bucket always belong to one episode, so they are pre-aggregated before the shuffle. The window
    then processes at most one row per bucket, regardless of the number of failed calls.
    """
    caller_keys = ["org_id", "environment"]
    start_time = F.col("first_failure_at")
    agg_exprs = (
        F.min(start_time).alias("first_failure_at"),
        F.max("last_failure_at").alias("last_failure_at"),
        F.sum("n_failures").alias("n_failures"),
        F.sum("n_network").alias("n_network"),
    )
    time_bucket = floor_div(epoch_micros(start_time), gap // timedelta(microseconds=1))
    window = Window.partitionBy(*caller_keys).orderBy(start_time)
    prev_max_end = F.max("last_failure_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.groupBy(*caller_keys, time_bucket.alias("slot"))
        .agg(*agg_exprs)
        .withColumn("follows_gap", start_time - prev_max_end > gap)
        .withColumn("episode", F.count_if("follows_gap").over(window))
        .groupBy(*caller_keys, "episode")
        .agg(*agg_exprs)
        .drop("episode")
    )


class OutageEpisodes(StreamJob):
    """Groups each organisation's failed requests into episodes. Late data can merge episodes."""

    name = "outage_episodes"
    inputs = ("query_calls",)

    def __init__(self, warehouse: Warehouse, gap: timedelta = timedelta(minutes=10)):
        super().__init__(warehouse)
        self._gap = gap
        self.table = warehouse.snapshot_table(
            self.name, EPISODES_SCHEMA, shard_by_month("first_failure_at")
        )

    def transform(self, calls: DataFrame) -> DataFrame:
        return deduplicate_stream(
            failed_requests(calls),
            "call_id",
            "org_id",
            "environment",
            F.col("started_at").alias("first_failure_at"),
            F.col("started_at").alias("last_failure_at"),
            F.lit(1).alias("n_failures"),
            F.isnull("http_code").cast("int").alias("n_network"),
        ).drop("call_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(self.warehouse.spark) as scratch:
            self._merge(scratch.keep(batch_df), batch_id)

    def _merge(self, failures: DataFrame, batch_id: int) -> None:
        min_ts, max_ts = (
            failures.agg(fn("first_failure_at")).scalar() for fn in (F.min, F.max)
        )
        # An episode within the gap of this batch's time range may be in another month's shard.
        merge_candidates = self.table.read().filter(
            (F.col("last_failure_at") >= min_ts - self._gap)
            & (F.col("first_failure_at") <= max_ts + self._gap)
        )
        self.table.merge(
            failures,
            lambda stored, new: merge_episodes(stored.unionByName(new), self._gap),
            batch_id,
            more_shards=self.table.shards_of(merge_candidates),
        )

    def result(self) -> DataFrame:
        return self.table.read()


class ReloadLedger(StreamJob):
    """Tracks each partition's latest reload and latest successful reload.

    No deduplication is needed because duplicates do not affect ``max``.
    """

    name = "reload_ledger"
    inputs = ("query_calls",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        by_launch_month = shard_by_hash("right(launch_date, 7)", 16)
        self.table = warehouse.snapshot_table(self.name, LEDGER_SCHEMA, by_launch_month)

    def transform(self, calls: DataFrame) -> DataFrame:
        return with_failure_flag(filter_partition_calls(calls)).select(
            *PARTITION_KEY,
            F.struct("started_at", "call_id", "failed").alias("last_call"),
            F.when(~F.col("failed"), F.col("started_at")).alias("last_success_at"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.accumulate(
            batch_df, PARTITION_KEY, batch_id, last_call=F.max, last_success_at=F.max
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            *PARTITION_KEY,
            F.col("last_call.call_id").alias("last_call_id"),
            F.col("last_call.failed").alias("last_failed"),
            "last_success_at",
        )
