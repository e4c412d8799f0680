"""Payment reconciliation and duplicate charge detection."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.money import MONEY_TOTAL, total_or_zero
from martflow.functions.times import seconds_between
from martflow.operators.ordered import max_before, with_running_aggregates
from martflow.operators.skew import find_hot_keys


def reconcile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile conformed order totals with payments, including payments for unknown orders."""
    payment_totals = (
        payments.groupBy("order_id")
        .agg(F.count("*").alias("n_payments"), F.sum("amount").alias("paid"))
        .filter(F.col("order_id").isNotNull())
    )
    balance = (F.col("total") - total_or_zero("paid")).cast(MONEY_TOTAL)
    status = (
        F.when(F.col("is_known").isNull(), "unknown_order")
        .when(F.col("total").isNull(), "no_total")
        .when(balance == 0, "settled")
        .when(F.col("n_payments").isNull(), "unpaid")
        .when(balance > 0, "underpaid")
        .otherwise("overpaid")
    )
    return (
        orders.withColumn("is_known", F.lit(True))
        .join(payment_totals, "order_id", "full")
        .select(
            "order_id",
            "total",
            F.zeroifnull("n_payments").alias("n_payments"),
            total_or_zero("paid").alias("paid_total"),
            balance.alias("balance"),
            status.alias("verdict"),
        )
    )


def find_duplicate_charges(
    raw_payments: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find payments within ``max_gap`` of a prior one with the same order, product and amount."""
    charge_key = ["order_id", "product_id", "amount"]
    charges = (
        raw_payments.select("payment_id", "paid_at", *charge_key)
        .dropna()
        .filter(F.col("amount") > 0)
    )
    previous = F.col("previous")
    ordered = with_running_aggregates(
        charges,
        find_hot_keys(charges, *charge_key),
        ["paid_at", "payment_id"],
        previous=max_before(F.struct("paid_at", "payment_id")),
    )
    # Redelivered rows sort next to the original, so this also deduplicates without another shuffle.
    is_distinct_payment = previous["payment_id"] != F.col("payment_id")
    return ordered.filter(
        is_distinct_payment & (F.col("paid_at") - previous["paid_at"] <= max_gap)
    ).select(
        "payment_id",
        "order_id",
        "amount",
        previous["payment_id"].alias("previous_payment_id"),
        seconds_between(previous["paid_at"], F.col("paid_at"))
        .cast("double")
        .alias("gap_seconds"),
    )
