"""Mart jobs that run on a directory of input tables for the first quarter of 2026.

Jobs that maintain a stored mart start from a point-in-time snapshot, rebuilt from the rows
ingested before a cutoff.
"""

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.times import is_in_days
from martflow.ingest.conform import conform
from martflow.mart.late_data import refresh_late_data
from martflow.mart.metrics import MART_SCHEMA, diff_versions, orders_mart
from martflow.mart.products import CategoryRevenueMart, rank_products
from martflow.mart.publish import Publication
from martflow.mart.reload import backfill, orders_mart_reload
from martflow.mart.reports import (
    monthly_rollup,
    preview_daily_orders,
    trailing_week_metrics,
)
from martflow.mart.sketches import CustomerSketches
from martflow.mart.stored import StoredMart
from martflow.quality.gates import freshness_gate
from martflow.sources.tables import Sources, read_table
from martflow.sources.warehouse import Warehouse


def aggregate_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the orders mart: orders, customers, order value and payments per day and segment."""
    return orders_mart(conform(Sources.read(spark, data_dir)))


def mart_partition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart as of noon on 4 March, then run that day's last scheduled reload."""
    mart = StoredMart(Warehouse.fresh(spark))
    raw = Sources.read(spark, data_dir)
    mart.build(raw.ingested_before(datetime(2026, 3, 4, 12)))
    orders_mart_reload(mart, raw).run(logical_date=datetime(2026, 3, 4, 23, 55))
    return mart.read()


def mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart as of 15 February, then backfill February, stopping halfway and resuming."""
    mart = StoredMart(Warehouse.fresh(spark))
    raw = Sources.read(spark, data_dir)
    mart.build(raw.ingested_before(datetime(2026, 2, 15)))
    backfill_february = partial(
        backfill, mart, raw, "01-02-2026", "28-02-2026", backfill_id="february"
    )
    backfill_february(max_days=14)
    backfill_february()
    return mart.read()


def mart_late_data_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart as of 31 March, apply all late-arriving data and flag the changed days."""
    mart = StoredMart(Warehouse.fresh(spark))
    raw = Sources.read(spark, data_dir)
    mart.build(raw.ingested_before(datetime(2026, 3, 31)))
    report = refresh_late_data(mart, raw)
    return mart.read().withColumn(
        "day_changed", is_in_days(F.col("order_date"), report.rewritten)
    )


def publish_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit three month-end versions and return the published view.

    The last version is stale: its data only runs to mid-March.
    """
    publication = Publication(Warehouse.fresh(spark), "published_orders", MART_SCHEMA)
    raw = Sources.read(spark, data_dir)
    versions = (
        (1, date(2026, 1, 31), date(2026, 1, 31)),
        (2, date(2026, 2, 28), date(2026, 2, 28)),
        (3, date(2026, 3, 14), date(2026, 3, 31)),
    )
    for version_no, loaded_through, as_of in versions:
        snapshot = raw.ingested_before(
            datetime.combine(loaded_through + timedelta(days=1), time.min)
        )
        quality_gates = partial(freshness_gate, as_of=as_of)
        publication.offer(version_no, orders_mart(conform(snapshot)), quality_gates)
    return publication.read()


def mart_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the mart as of 15 March against the mart built from all rows."""
    raw = Sources.read(spark, data_dir)
    published = orders_mart(conform(raw.ingested_before(datetime(2026, 3, 15))))
    return diff_versions(published, orders_mart(conform(raw)))


def mart_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by month and segment, with subtotals and exact distinct customer counts."""
    sources = conform(Sources.read(spark, data_dir))
    return monthly_rollup(sources.orders, sources.customers)


def mart_trailing_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing seven-day orders, customers and value per segment and day of the quarter."""
    sources = conform(Sources.read(spark, data_dir))
    return trailing_week_metrics(
        sources.orders, sources.customers, date(2026, 1, 1), date(2026, 3, 31)
    )


def partition_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 100 untruncated orders per day for inspection before publishing."""
    return preview_daily_orders(read_table(spark, data_dir, "raw_orders"))


def category_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of payments, refunds and net revenue per category, partitioned by day."""
    mart = CategoryRevenueMart(Warehouse.fresh(spark))
    mart.build(Sources.read(spark, data_dir))
    return mart.read()


def category_day_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category revenue as of noon on 4 March, then reload only that day's partition."""
    mart = CategoryRevenueMart(Warehouse.fresh(spark))
    raw = Sources.read(spark, data_dir)
    mart.build(raw.ingested_before(datetime(2026, 3, 4, 12)))
    mart.reload(raw, [date(2026, 3, 4)])
    return mart.read()


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by net revenue for each month and category."""
    return rank_products(Sources.read(spark, data_dir))


def approx_customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day, week, month and overall from stored daily sketches."""
    sketches = CustomerSketches(Warehouse.fresh(spark))
    sketches.build(conform(Sources.read(spark, data_dir)).orders)
    return sketches.rollup()
