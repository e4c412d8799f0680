"""Data quality reports that run on a directory of input tables for Q1 2026."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martflow.ingest.conform import conform
from martflow.quality.checks import completeness, consistency, freshness
from martflow.quality.deliveries import (
    arrival_lags,
    missing_revisions,
    volume_anomalies,
)
from martflow.quality.payments import find_duplicate_charges, reconcile
from martflow.quality.profile import dominant_values, profile_columns
from martflow.quality.quarantine import OrderQuarantine
from martflow.quality.validation import validate
from martflow.sources.tables import Sources, read_table
from martflow.sources.warehouse import Warehouse

QUARTER_END = date(2026, 3, 31)
EXPECTED_COLUMNS = {
    "customers": "customer_id bigint, segment string",
    "orders": "order_id bigint, revision int",
    "payments": "payment_id bigint, amount decimal(12,2), currency string",
    "products": "product_id bigint, price_text decimal(12,2)",
}


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the four source tables against their expected schemas."""
    return validate(Sources.as_stored(spark, data_dir), EXPECTED_COLUMNS)


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the required columns of the four source tables."""
    return completeness(Sources.read(spark, data_dir))


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each source lags by at most two days, for every day through the end of April."""
    return freshness(Sources.read(spark, data_dir), date(2026, 1, 1), date(2026, 4, 30))


def check_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys and foreign key violations in the four source tables."""
    return consistency(Sources.read(spark, data_dir))


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split current orders into clean and quarantine tables and report all rule violations."""
    quarantine = OrderQuarantine(Warehouse.fresh(spark))
    quarantine.rebuild(Sources.read(spark, data_dir), as_of=QUARTER_END)
    return quarantine.placement()


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order totals with payments, including payments for unknown orders."""
    sources = conform(Sources.read(spark, data_dir))
    return reconcile(sources.orders, sources.payments)


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges with different payment IDs."""
    return find_duplicate_charges(read_table(spark, data_dir, "raw_payments"))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact profile statistics for every column of the four source tables."""
    return Sources.read(spark, data_dir).stack(lambda _, df: profile_columns(df))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with at least 1% of order rows and products with at least 1% of payments."""
    raw = Sources.read(spark, data_dir)
    hot_customers = dominant_values(raw.orders, "customer_id")
    return hot_customers.unionByName(dominant_values(raw.payments, "product_id"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per source to help size the reload lookback window."""
    return arrival_lags(Sources.read(spark, data_dir))


def revision_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing updates from gaps in each source's revision numbers."""
    return missing_revisions(Sources.read(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible missing or duplicate loads: daily orders below 0.5x or above 2x baseline."""
    orders = conform(Sources.read(spark, data_dir)).orders
    return volume_anomalies(orders, date(2026, 1, 29), QUARTER_END)
