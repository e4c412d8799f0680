"""Streaming data quality monitoring for order changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.operators.pruning import prune_by_ids
from martflow.quality.deliveries import EXTRACT_INTERVAL
from martflow.sources.snapshot_table import shard_by_month
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse
from martflow.streaming.job import StreamJob

ISSUE_COUNT_COLUMNS = ("n_incomplete", "n_late", "n_orphans")
REPORT_SCHEMA = """
    window_start timestamp_ntz, n_rows bigint, n_incomplete bigint, n_late bigint,
    n_orphans bigint"""


class QualityMonitor(StreamJob):
    """Counts incomplete, late and orphaned order rows per hour.

    Customers are read from ``static_tables``.
    """

    name = "quality_monitor"
    inputs = ("raw_orders",)

    def __init__(
        self, warehouse: Warehouse, static_tables: Sources, max_percent: int = 5
    ):
        super().__init__(warehouse)
        self._static = static_tables
        self._max_percent = max_percent
        self.table = warehouse.snapshot_table(
            self.name, REPORT_SCHEMA, shard_by_month("window_start")
        )

    def transform(self, orders: DataFrame) -> DataFrame:
        is_incomplete = (
            F.isnull("customer_id") | F.isnull("total") | F.isnull("ordered_at")
        )
        return orders.select(
            F.window("ingested_at", "1 hour")["start"].alias("window_start"),
            "customer_id",
            is_incomplete.alias("is_incomplete"),
            (F.col("ingested_at") - F.col("updated_at") > EXTRACT_INTERVAL).alias(
                "is_late"
            ),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate so that a hot key, such as a guest account, joins as one row per hour.
        per_customer = batch_df.groupBy("window_start", "customer_id").agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_incomplete").alias("n_incomplete"),
            F.count_if("is_late").alias("n_late"),
        )
        customers = prune_by_ids(
            self._static.reopened().customers, batch_df, "customer_id"
        )
        known_customers = customers.groupBy("customer_id").agg(
            F.lit(True).alias("is_known")
        )
        is_orphan = F.col("customer_id").isNotNull() & F.col("is_known").isNull()
        counts = per_customer.join(known_customers, "customer_id", "left").withColumn(
            "n_orphans", F.when(is_orphan, F.col("n_rows")).otherwise(0)
        )
        self.table.accumulate(counts, ["window_start"], batch_id)

    def result(self) -> DataFrame:
        passed = (
            F.greatest(*ISSUE_COUNT_COLUMNS) * 100
            <= F.col("n_rows") * self._max_percent
        )
        return self.table.read().withColumn("passed", passed)
