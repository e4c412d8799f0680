"""Reports on current orders at grains other than the mart's day and segment."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions.money import money_sum
from martflow.functions.times import calendar, day_of
from martflow.mart.metrics import with_segment
from martflow.operators.revisions import latest_revision
from martflow.sources.scratch import ScratchSpace

ALL = "all"
WEEK_DAYS = 7
MAX_BROADCAST_IDS = 1_000_000


def monthly_rollup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate conformed orders by month and segment, with subtotals and exact distinct customers.

    Each customer has one segment, so pre-aggregating by month and customer leaves one row per
    customer in every group. A plain count is then an exact distinct count at each level.
    """

    def explode_with_subtotal(dimension: Column) -> Column:
        return F.explode(F.array(dimension, F.lit(ALL)))

    per_customer = (
        orders.filter(F.col("order_date").isNotNull())
        .withColumn(
            "order_month", explode_with_subtotal(F.date_format("order_date", "yyyy-MM"))
        )
        .groupBy("order_month", "customer_id")
        .agg(F.count("*").alias("n"), F.sum("total").alias("total"))
    )
    return (
        with_segment(per_customer, customers)
        .withColumn("segment", explode_with_subtotal(F.col("segment")))
        .groupBy("order_month", "segment")
        .agg(
            F.sum("n").alias("n_orders"),
            F.count("customer_id").alias("n_customers"),
            money_sum("total").alias("order_total"),
        )
    )


def trailing_week_metrics(
    orders: DataFrame, customers: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute trailing seven-day orders, customers and value as a dense daily series per segment.

    Each customer is counted once per window, on their latest order date in it. An order date stays
    the latest until the customer's next one, so rows can be pre-aggregated by that gap before they
    are exploded across report dates.
    """
    day = F.col("day")
    in_range = F.col("order_date").between(
        start_date - timedelta(days=WEEK_DAYS - 1), end_date
    )
    # Out-of-range orders get a null day: they are not counted, but their segment still appears.
    per_customer = (
        orders.filter(F.col("order_date").isNotNull())
        .groupBy("customer_id", F.when(in_range, F.col("order_date")).alias("day"))
        .agg(F.count("*").alias("n"), F.sum("total").alias("total"))
    )
    next_order_day = F.lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    daily_totals = (
        with_segment(per_customer, customers)
        .withColumn(
            "last_for", F.least(F.datediff(next_order_day, day), F.lit(WEEK_DAYS))
        )
        .groupBy("segment", "day", "last_for")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.count("customer_id").alias("customers"),
        )
    )
    age_days = F.datediff("report_date", day)
    in_week = age_days.between(0, WEEK_DAYS - 1)

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        daily_totals.withColumn("report_date", calendar(start_date, end_date))
        .groupBy("report_date", "segment")
        .agg(
            sum_if(age_days == 0, "n").alias("n_orders"),
            sum_if(in_week, "n").alias("week_orders"),
            sum_if(in_week & (age_days < F.col("last_for")), "customers").alias(
                "week_customers"
            ),
            money_sum(F.when(in_week, F.col("total"))).alias("week_total"),
        )
    )


def preview_daily_orders(raw_orders: DataFrame, rows_per_day: int = 100) -> DataFrame:
    """Return each day's current orders with the lowest ids, untruncated, and the daily order count.

    Spark applies the rank limit before the shuffle, so a high-volume day is never sent in full to
    one task. Notes can be long and are fetched only for the selected orders.
    """
    orders = (
        latest_revision(raw_orders, "order_id")
        .select("order_id", day_of("ordered_at").alias("order_date"))
        .filter(F.col("order_date").isNotNull())
    )
    row_no = F.row_number().over(Window.partitionBy("order_date").orderBy("order_id"))
    selected, n_selected = ScratchSpace(raw_orders.sparkSession).keep_counted(
        orders.withColumn("row_no", row_no)
        .filter(F.col("row_no") <= rows_per_day)
        .join(
            orders.groupBy("order_date").agg(F.count("*").alias("day_orders")),
            "order_date",
        )
    )
    if n_selected <= MAX_BROADCAST_IDS:
        raw_orders = raw_orders.join(
            F.broadcast(selected.select("order_id")), "order_id", "semi"
        )
    return (
        latest_revision(raw_orders, "order_id")
        .join(selected, "order_id")
        .select("order_date", "row_no", "day_orders", "order_id", "total", "note")
    )
