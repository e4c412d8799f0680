"""Incremental refresh of the orders mart from a stream of order changes."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martflow.functions.times import EPOCH, day_of, is_in_days
from martflow.ingest.conform import conform
from martflow.ingest.merges import merge_revisions
from martflow.mart.metrics import orders_mart
from martflow.mart.stored import StoredMart
from martflow.operators.pruning import prune_by_ids
from martflow.operators.revisions import latest_revision
from martflow.session import run_jobs_in_parallel
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse
from martflow.streaming.job import StreamJob

ORDER_LOG_SCHEMA = """
    order_id bigint, revision int, customer_id bigint, total decimal(12,2), order_date date,
    filed_under date, batch_id bigint"""


class MartRefresh(StreamJob):
    """Writes each batch's order changes to a changelog and rebuilds the affected days.

    A batch appends only the revisions that become an order's latest. Each is logged under its order
    date and, if that changed, also under the previous date, so a day's current orders can be
    derived from that day's entries alone. The log is sorted by day and id, so a batch reads only
    the Parquet pages for its own ids and days. Customers and payments are reloaded from
    ``static_tables`` for every batch.

    The job sees only the orders in its input stream, so it writes to a separate table from the one
    that the batch jobs maintain.
    """

    name = "mart_refresh"
    inputs = ("raw_orders",)

    def __init__(self, warehouse: Warehouse, static_tables: Sources):
        super().__init__(warehouse)
        self._static = static_tables
        self.mart = StoredMart(warehouse, "live_mart_orders")
        self._log = warehouse.partitioned_table(
            "mart_refresh_log", ORDER_LOG_SCHEMA, "batch_id"
        )

    def transform(self, orders: DataFrame) -> DataFrame:
        order_date = day_of("ordered_at").alias("order_date")
        return orders.select("order_id", "revision", "customer_id", "total", order_date)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if affected_days := self._log_winners(batch_df, batch_id):
            self._rebuild(affected_days)

    def result(self) -> DataFrame:
        return self.mart.read()

    def _log_winners(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Log the new latest revisions and return the affected days. Idempotent on retry."""
        history = (
            self._log.read()
            .filter(F.col("batch_id") < batch_id)
            .select(batch_df.columns)
        )
        existing = prune_by_ids(history, batch_df, "order_id")
        merged = merge_revisions(existing, batch_df, "order_id", "order_date")
        previous_day = F.coalesce("stored_order_date", "order_date")
        days = F.array_distinct(F.array("order_date", previous_day))
        observation = Observation()
        entries = (
            merged.filter("is_new")
            .select(
                "*",
                F.explode(days).alias("filed_under"),
                F.lit(batch_id).alias("batch_id"),
            )
            .sortWithinPartitions("batch_id", "filed_under", "order_id")
            .observe(
                observation, F.collect_set(F.unix_date("filed_under")).alias("days")
            )
        )
        self._log.replace_partitions(entries, [batch_id])
        return [
            EPOCH.date() + timedelta(days=epoch_day)
            for epoch_day in observation.get["days"]
        ]

    def _rebuild(self, days: Collection[date]) -> None:
        spark = self.warehouse.spark
        static_tables = self._static.reopened()
        entries = self._log.read().filter(is_in_days(F.col("filed_under"), days))
        orders = latest_revision(entries, "order_id").filter(
            is_in_days(F.col("order_date"), days)
        )
        customers, payments = run_jobs_in_parallel(
            spark,
            lambda: prune_by_ids(static_tables.customers, entries, "customer_id"),
            lambda: prune_by_ids(static_tables.payments, entries, "order_id"),
        )
        conformed = conform(
            static_tables.replace(customers=customers, payments=payments)
        )
        self.mart.replace_days(orders_mart(conformed.replace(orders=orders)), days)
