"""Orders mart metrics: order counts, customer counts and totals per day and customer segment."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.money import money_sum
from martflow.functions.text import or_unknown
from martflow.functions.times import is_in_days
from martflow.ingest.conform import conform
from martflow.operators.pruning import IdFilter, prune_by_ids
from martflow.sources.scratch import materialize
from martflow.sources.tables import CUSTOMERS, ORDERS, PAYMENTS, SourceSpec, Sources

MART_SOURCES = (CUSTOMERS, ORDERS, PAYMENTS)
MART_SCHEMA = """
    order_date date, segment string, n_orders bigint, n_customers bigint,
    order_total decimal(22,2), paid_total decimal(22,2)"""
MART_KEY = ["order_date", "segment"]
# Maps each measure to its delta column in a version diff.
DELTAS = {
    "n_orders": "orders_delta",
    "n_customers": "customers_delta",
    "order_total": "order_total_delta",
    "paid_total": "paid_total_delta",
}


def orders_mart(sources: Sources) -> DataFrame:
    """Compute the orders mart from conformed sources, attributing payments to the order date.

    Orders are pre-aggregated by day and customer before the customer join. This avoids skew from
    hot keys, such as a guest account with a third of all orders, and turns the distinct customer
    count into a plain count.
    """
    payments = sources.payments.filter(F.col("order_id").isNotNull())
    paid_per_order = payments.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    per_customer = (
        sources.orders.filter(F.col("order_date").isNotNull())
        .join(paid_per_order, "order_id", "left")
        .groupBy("order_date", "customer_id")
        .agg(
            F.count("*").alias("n"),
            F.sum("total").alias("total"),
            F.sum("paid").alias("paid"),
        )
    )
    return (
        with_segment(per_customer, sources.customers)
        .groupBy(*MART_KEY)
        .agg(
            F.sum("n").alias("n_orders"),
            F.count("customer_id").alias("n_customers"),
            money_sum("total").alias("order_total"),
            money_sum("paid").alias("paid_total"),
        )
    )


def with_segment(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the current segment to a DataFrame pre-aggregated to a few rows per customer."""
    joined = df.join(customers.select("customer_id", "segment"), "customer_id", "left")
    return joined.withColumn("segment", or_unknown("segment"))


def filter_sources_for_days(raw: Sources, days: Collection[date]) -> Sources:
    """Filter the raw sources to rows that can affect ``days``, so other rows are never shuffled.

    All revisions of an order are kept, since a later one may have moved it to another day. Reads
    of landed sources are pruned by day and id; other sources are scanned once.
    """
    candidates = materialize(
        raw.on_days(ORDERS, days).select("order_id", "customer_id")
    )
    order_filter = IdFilter(candidates, "order_id")

    def prune_source(source: SourceSpec, df: DataFrame) -> DataFrame:
        if source == CUSTOMERS:
            return prune_by_ids(df, candidates, "customer_id")
        return order_filter.matching(df) if source in (ORDERS, PAYMENTS) else df

    return raw.map(prune_source)


def orders_mart_for_days(raw: Sources, days: Collection[date]) -> DataFrame:
    """Compute the orders mart for the given days only."""
    return orders_mart(conform(filter_sources_for_days(raw, days))).filter(
        is_in_days(F.col("order_date"), days)
    )


def diff_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows that differ between two mart versions, with new minus old per measure."""

    def pack_measures(mart: DataFrame, alias: str) -> DataFrame:
        return mart.select(*MART_KEY, F.struct(*DELTAS).alias(alias))

    before, after = F.col("before"), F.col("after")
    change_kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    deltas = (
        (F.zeroifnull(after[measure]) - F.zeroifnull(before[measure]))
        .cast(new.schema[measure].dataType)
        .alias(delta_name)
        for measure, delta_name in DELTAS.items()
    )
    return (
        pack_measures(old, "before")
        .join(pack_measures(new, "after"), MART_KEY, "full")
        .filter(~before.eqNullSafe(after))
        .select(*MART_KEY, change_kind.alias("change_kind"), *deltas)
    )
