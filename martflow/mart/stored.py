"""The orders mart, stored as a table partitioned by day."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from martflow.ingest.conform import conform
from martflow.mart.metrics import MART_SCHEMA, MART_SOURCES, orders_mart
from martflow.session import run_jobs_in_parallel
from martflow.sources.catalog_table import repartition_for_write
from martflow.sources.progress import WatermarkStore
from martflow.sources.tables import Sources
from martflow.sources.warehouse import Warehouse


class StoredMart:
    """The mart table, with watermarks tracking the source rows reflected in all its partitions."""

    def __init__(self, warehouse: Warehouse, name: str = "mart_orders"):
        self.warehouse = warehouse
        self.name = name
        self.table = warehouse.partitioned_table(name, MART_SCHEMA, "order_date")
        self.progress = WatermarkStore(warehouse, f"{name}_progress")

    def read(self) -> DataFrame:
        return self.table.read()

    def build(self, raw: Sources) -> int:
        """Overwrite the whole mart and return the number of rows written."""
        df = repartition_for_write(orders_mart(conform(raw)), "order_date")
        n_rows, source_changes = run_jobs_in_parallel(
            self.warehouse.spark,
            lambda: self.table.overwrite(df),
            lambda: self.progress.compare(raw, MART_SOURCES),
        )
        self.progress.record(source_changes)
        return n_rows

    def replace_days(self, df: DataFrame, days: Collection[date]) -> int:
        """Overwrite only the partitions for ``days`` with the matching rows of ``df``."""
        return self.table.replace_partitions(
            repartition_for_write(df, "order_date"), days
        )
