"""Product metrics: daily revenue by category and monthly product rankings."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.money import money_sum
from martflow.functions.text import or_unknown
from martflow.ingest.conform import conform_payments, conform_products
from martflow.operators.skew import find_hot_keys, lookup_join
from martflow.sources.catalog_table import repartition_for_write
from martflow.sources.tables import PAYMENTS, Sources
from martflow.sources.warehouse import Warehouse

CATEGORY_REVENUE_SCHEMA = """
    paid_date date, category string, n_payments bigint, n_orders bigint,
    gross_total decimal(22,2), refund_total decimal(22,2), net_total decimal(22,2)"""


def payments_with_category(raw: Sources) -> DataFrame:
    """Return conformed payments with their product category, which is null if unknown."""
    categories = conform_products(raw.products).select("product_id", "category")
    hot_keys = find_hot_keys(raw.payments, "product_id")
    return lookup_join(
        conform_payments(raw.payments), categories, hot_keys, ["payment_id"]
    )


def category_revenue(raw: Sources) -> DataFrame:
    """Aggregate payments, refunds and net revenue by payment date and category."""
    amount = F.col("amount")
    dated_payments = raw.payments.filter(F.col("paid_at").isNotNull())
    return (
        payments_with_category(raw.replace(payments=dated_payments))
        .groupBy("paid_date", or_unknown("category").alias("category"))
        .agg(
            F.count("*").alias("n_payments"),
            F.count_distinct("order_id").alias("n_orders"),
            money_sum(F.when(amount > 0, amount)).alias("gross_total"),
            money_sum(F.when(amount < 0, -amount)).alias("refund_total"),
            money_sum(amount).alias("net_total"),
        )
    )


class CategoryRevenueMart:
    """Stores ``category_revenue`` in a table partitioned by day."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.partitioned_table(
            "mart_category_revenue", CATEGORY_REVENUE_SCHEMA, "paid_date"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def build(self, raw: Sources) -> int:
        return self.table.overwrite(
            repartition_for_write(category_revenue(raw), "paid_date")
        )

    def reload(self, raw: Sources, days: Collection[date]) -> int:
        """Rebuild the given days. Payments are immutable, so only those days' rows are read."""
        revenue = category_revenue(raw.replace(payments=raw.on_days(PAYMENTS, days)))
        return self.table.replace_partitions(
            repartition_for_write(revenue, "paid_date"), days
        )


def rank_products(raw: Sources, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by net revenue for each month and category."""
    is_complete = (
        F.isnotnull("paid_at") & F.isnotnull("product_id") & F.isnotnull("amount")
    )
    products = conform_products(raw.products)
    monthly_revenue = (
        conform_payments(raw.payments.filter(is_complete))
        .groupBy(F.trunc("paid_date", "month").alias("paid_month"), "product_id")
        .agg(F.count("*").alias("n_payments"), money_sum("amount").alias("net_total"))
    )
    rank_window = Window.partitionBy("paid_month", "category").orderBy(
        F.desc("net_total"), "product_id"
    )
    return (
        monthly_revenue.join(
            products.select("product_id", "category"), "product_id", "left"
        )
        .withColumn("category", or_unknown("category"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(
            "paid_month", "category", "place", "product_id", "n_payments", "net_total"
        )
    )
