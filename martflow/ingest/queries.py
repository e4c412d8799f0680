"""Ingestion jobs that run against a directory of input tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.money import money_sum
from martflow.functions.times import timestamp
from martflow.ingest import conform
from martflow.ingest.compaction import DailyLanding
from martflow.ingest.extract import LandingZone, summarize_ingestion
from martflow.ingest.feeds import (
    ORDER_FEED,
    PAYMENT_FEED,
    FeedLoader,
    profile_order_feed_schema,
)
from martflow.ingest.merges import CurrentCustomers, CurrentOrders
from martflow.sources.scratch import materialize
from martflow.sources.tables import ORDERS, Sources, read_table
from martflow.sources.warehouse import Warehouse

FEBRUARY = datetime(2026, 2, 1)
MARCH = datetime(2026, 3, 1)


def transform_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each customer."""
    return conform.conform_customers(read_table(spark, data_dir, "raw_customers"))


def transform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each order, with its order date."""
    return conform.conform_orders(read_table(spark, data_dir, "raw_orders"))


def transform_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned, deduplicated payments with their payment dates."""
    return conform.conform_payments(read_table(spark, data_dir, "raw_payments"))


def transform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each product, with its price parsed as a decimal."""
    return conform.conform_products(read_table(spark, data_dir, "raw_products"))


def extract_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the four sources up to March, resume for the rest, and return an ingestion summary."""
    warehouse = Warehouse.fresh(spark)
    raw = Sources.read(spark, data_dir)
    LandingZone(warehouse).extract(raw, before=MARCH)
    resumed_zone = LandingZone(warehouse)
    resumed_zone.extract(raw)
    return summarize_ingestion(resumed_zone.read())


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land orders in four loads a day, compact completed days, and return per-partition stats."""
    landing = DailyLanding(Warehouse.fresh(spark), ORDERS)
    orders_df = read_table(spark, data_dir, "raw_orders")
    for start_hour in range(0, 24, 6):
        landing.append(
            orders_df.filter(F.hour("ingested_at").between(start_hour, start_hour + 5))
        )
    files_before_df = materialize(
        landing.files().selectExpr("ingest_date", "n_files AS files_before")
    )
    landing.compact(before=date(2026, 3, 31))
    return (
        landing.table.read()
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("order_id").alias("n_ids"),
            money_sum("total").alias("total_sum"),
        )
        .join(files_before_df, "ingest_date")
        .join(
            landing.files().selectExpr("ingest_date", "n_files AS files_after"),
            "ingest_date",
        )
    )


def order_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the partner JSON order feed, quarantine invalid lines, and return a verdict per line."""
    loader = FeedLoader(Warehouse.fresh(spark), ORDER_FEED)
    loader.load(read_table(spark, data_dir, "landed_lines"))
    return loader.verdicts().drop("status")


def payment_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the partner CSV payment feed, and return a verdict per line."""
    loader = FeedLoader(Warehouse.fresh(spark), PAYMENT_FEED)
    loader.load(read_table(spark, data_dir, "landed_lines"))
    return loader.verdicts()


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the order feed's observed fields and types with the expected schema."""
    return profile_order_feed_schema(read_table(spark, data_dir, "landed_lines"))


def orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order changes in monthly batches, then replay the February batch."""
    orders = CurrentOrders(Warehouse.fresh(spark))
    batches = _split_monthly_batches(read_table(spark, data_dir, "raw_orders"))
    for batch_id in (1, 2, 3, 2):
        orders.merge(batches[batch_id], batch_id)
    return orders.read().drop("sales_channel", "note", "updated_at", "ingested_at")


def customers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply customer upserts and deletes in monthly batches, then replay the January batch."""
    customers = CurrentCustomers(Warehouse.fresh(spark))
    batches = _split_monthly_batches(read_table(spark, data_dir, "raw_customers"))
    for batch_id in (1, 2, 3, 1):
        customers.merge(batches[batch_id])
    return customers.read().select(
        "customer_id", "revision", "customer_name", "email", "segment"
    )


def _split_monthly_batches(df: DataFrame) -> dict[int, DataFrame]:
    """Split rows into three batches by ingestion time: before, during and after February."""
    ingested_at = F.col("ingested_at")
    february = timestamp(FEBRUARY)
    march = timestamp(MARCH)
    return {
        1: df.filter(ingested_at < february),
        2: df.filter((ingested_at >= february) & (ingested_at < march)),
        3: df.filter(ingested_at >= march),
    }
