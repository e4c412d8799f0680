"""Streaming aggregation and order matching for the payment feed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import clean_code, or_unknown
from martflow.functions.times import seconds_between
from martflow.operators.pruning import prune_by_ids
from martflow.operators.skew import find_hot_keys, lookup_join
from martflow.sources.snapshot_table import shard_by_month
from martflow.sources.warehouse import Warehouse
from martflow.streaming.job import StreamJob, deduplicate_stream

TOTALS_SCHEMA = """
    window_start timestamp_ntz, pay_method string, n_payments bigint, n_refunds bigint,
    net_total decimal(22,2)"""
ORDER_COLUMNS = ("order_id", "customer_id", "ordered_at")
PAYMENT_COLUMNS = ("payment_id", "amount", "paid_at")
ARRIVALS_SCHEMA = """
    order_id bigint, customer_id bigint, ordered_at timestamp_ntz,
    payment_id bigint, amount decimal(12,2), paid_at timestamp_ntz, batch_id bigint"""
MATCHES_SCHEMA = """
    payment_id bigint, order_id bigint, customer_id bigint, amount decimal(12,2),
    wait_seconds double, batch_id bigint"""


class PaymentTotals(StreamJob):
    """Computes deduplicated payment counts, refund counts and net amounts per hour and method."""

    name = "payment_totals"
    inputs = ("raw_payments",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = warehouse.snapshot_table(
            self.name, TOTALS_SCHEMA, shard_by_month("window_start")
        )

    def transform(self, payments: DataFrame) -> DataFrame:
        return deduplicate_stream(
            payments.filter(F.col("paid_at").isNotNull()),
            "payment_id",
            F.window("paid_at", "1 hour")["start"].alias("window_start"),
            or_unknown(clean_code("pay_method")).alias("pay_method"),
            "amount",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        amount = F.zeroifnull("amount")
        increments = batch_df.withColumns(
            {
                "n_payments": F.lit(1),
                "n_refunds": (amount < 0).cast("int"),
                "net_total": amount,
            }
        )
        self.table.accumulate(increments, ["window_start", "pay_method"], batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class OrderPaymentMatch(StreamJob):
    """Matches new orders with payments made within ``max_delay``, regardless of arrival order.

    A stream-stream join would keep all of an order's payments in one state partition indefinitely.
    Instead, new rows are staged in a table sorted by order id. Each batch reads only the Parquet
    pages and joins only the rows for its own order ids, with skew handling for hot keys.
    """

    name = "order_payment_match"
    inputs = ("raw_orders", "raw_payments")

    def __init__(self, warehouse: Warehouse, max_delay: timedelta = timedelta(days=7)):
        super().__init__(warehouse)
        self._within = max_delay
        self._arrivals = warehouse.partitioned_table(
            "match_arrivals", ARRIVALS_SCHEMA, "batch_id"
        )
        self.matches = warehouse.partitioned_table(
            "payment_matches", MATCHES_SCHEMA, "batch_id"
        )

    def transform(self, orders: DataFrame, payments: DataFrame) -> DataFrame:
        orders = orders.filter(
            (F.col("revision") == 1) & F.col("ordered_at").isNotNull()
        )
        payments = payments.dropna(subset=["order_id", "paid_at"])
        return orders.select(*ORDER_COLUMNS).unionByName(
            payments.select("order_id", *PAYMENT_COLUMNS), allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("batch_id", F.lit(batch_id))
        self._arrivals.replace_partitions(
            batch_df.sortWithinPartitions("batch_id", "order_id"), [batch_id]
        )
        staged = self._arrivals.read()
        candidates = prune_by_ids(
            staged, staged.filter(F.col("batch_id") == batch_id), "order_id"
        )
        is_order = F.col("payment_id").isNull()
        orders = (
            candidates.filter(is_order)
            .groupBy("order_id")
            .agg(
                F.first("customer_id").alias("customer_id"),
                F.first("ordered_at").alias("ordered_at"),
                F.min("batch_id").alias("order_batch_id"),
            )
        )
        raw_payments = candidates.filter(~is_order)
        payments = raw_payments.groupBy("order_id", *PAYMENT_COLUMNS).agg(
            F.min("batch_id").alias("payment_batch_id")
        )
        hot_keys = find_hot_keys(raw_payments, "order_id")
        ordered_at = F.col("ordered_at")
        paid_at = F.col("paid_at")
        # Assign each match to the first batch with both sides available, so it is written once.
        matches = (
            lookup_join(payments, orders, hot_keys, ["payment_id"], "inner")
            .filter(paid_at.between(ordered_at, ordered_at + self._within))
            .withColumn("batch_id", F.greatest("payment_batch_id", "order_batch_id"))
            .withColumn(
                "wait_seconds", seconds_between(ordered_at, paid_at).cast("double")
            )
        )
        self.matches.replace_partitions(matches, [batch_id])

    def result(self) -> DataFrame:
        return self.matches.read().drop("batch_id")
