"""Customer purchase summaries and cohort retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.money import money_sum, total_or_zero
from martflow.functions.times import start_of_week
from martflow.ingest.conform import conform
from martflow.mart.products import payments_with_category
from martflow.operators.skew import HotKeys, find_hot_keys
from martflow.sources.tables import Sources


def summarize_customers(raw: Sources) -> DataFrame:
    """Summarize orders, payments and the most frequent payment category per non-deleted customer.

    Payments are shuffled once by order and once by customer. Totals and category counts are
    partially aggregated first, so even a very active customer shuffles only one row per task.
    """
    sources = conform(raw)
    payments = payments_with_category(raw).select("order_id", "category", "amount")
    hot_keys = find_hot_keys(raw.payments.filter(F.isnotnull("order_id")), "order_id")
    activity = (
        _with_payments(sources.orders, payments, hot_keys)
        .groupBy("customer_id")
        .agg(
            F.count_if("counts_order").alias("n_orders"),
            F.max("order_date").alias("last_order_date"),
            money_sum(F.when(F.col("counts_order"), F.col("total"))).alias(
                "order_total"
            ),
            money_sum("amount").alias("paid_total"),
            F.mode("category", deterministic=True).alias("top_category"),
        )
    )
    return (
        sources.customers.filter(~F.col("is_deleted"))
        .join(activity, "customer_id", "left")
        .select(
            "customer_id",
            F.zeroifnull("n_orders").alias("n_orders"),
            "last_order_date",
            total_or_zero("order_total").alias("order_total"),
            total_or_zero("paid_total").alias("paid_total"),
            "top_category",
        )
    )


def _with_payments(
    orders: DataFrame, payments: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join orders to payments, flagging exactly one row per order with ``counts_order``.

    Orders with hot keys (at most ``MAX_HOT_KEYS`` rows) are broadcast to avoid shuffling their
    payments. Each of these orders is counted through an extra row that has no payment.
    """
    row_number = F.row_number().over(Window.partitionBy("order_id").orderBy("order_id"))
    numbered_payments = payments.filter(~hot_keys.holds_row()).withColumn(
        "line", row_number
    )
    is_first_row = F.coalesce("line", F.lit(1)) == 1
    joined = orders.join(numbered_payments, "order_id", "left").withColumn(
        "counts_order", is_first_row
    )
    if not hot_keys:
        return joined.drop("line")
    hot_orders = F.broadcast(orders.filter(hot_keys.holds_row()))
    hot_joined = payments.filter(hot_keys.holds_row()).join(hot_orders, "order_id")
    return joined.drop("line").unionByName(
        hot_joined.withColumn("counts_order", F.lit(False))
    )


def weekly_retention(orders: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Compute weekly retention, with cohorts based on each customer's first order in the range."""
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every cohort member is active in the first week, so the maximum equals the cohort size.
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort_week"))
    return (
        orders.filter(
            F.col("customer_id").isNotNull()
            & F.col("order_date").between(start_date, end_date)
        )
        .select("customer_id", start_of_week(F.col("order_date")).alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )
