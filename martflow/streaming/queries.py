"""Queries that replay historical input tables through streaming jobs, with checkpoint restarts."""

from pyspark.sql import DataFrame, SparkSession

from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse
from martflow.streaming.calls import CallHealth, OutageEpisodes, ReloadLedger
from martflow.streaming.feeds import FeedIngest
from martflow.streaming.history import replay_history
from martflow.streaming.mart import MartRefresh
from martflow.streaming.payments import OrderPaymentMatch, PaymentTotals
from martflow.streaming.quality import QualityMonitor
from martflow.streaming.readiness import JobReadiness


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the orders mart incrementally from streamed order changes and return it."""
    refresh = MartRefresh(Warehouse.fresh(spark), Sources.read(spark, data_dir))
    return replay_history(refresh, data_dir)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each line of the partner order files exactly once and return the file manifest."""
    return replay_history(FeedIngest(Warehouse.fresh(spark)), data_dir)


def stream_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly payment totals from a feed with late and duplicate records."""
    return replay_history(PaymentTotals(Warehouse.fresh(spark)), data_dir)


def stream_order_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match new orders with payments made within seven days."""
    return replay_history(OrderPaymentMatch(Warehouse.fresh(spark)), data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly completeness, freshness and referential integrity of order changes."""
    monitor = QualityMonitor(Warehouse.fresh(spark), Sources.read(spark, data_dir))
    return replay_history(monitor, data_dir)


def stream_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls, failures and alerts per environment in sliding 15-minute windows."""
    return replay_history(CallHealth(Warehouse.fresh(spark)), data_dir)


def stream_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each organisation's failed requests into outage episodes."""
    return replay_history(OutageEpisodes(Warehouse.fresh(spark)), data_dir)


def stream_reload_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partition's latest reload and latest successful reload."""
    return replay_history(ReloadLedger(Warehouse.fresh(spark)), data_dir)


def stream_job_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine each temporary job's readiness from polls that may arrive out of order."""
    return replay_history(JobReadiness(Warehouse.fresh(spark)), data_dir)
