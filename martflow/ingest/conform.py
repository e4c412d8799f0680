"""Clean and deduplicate to one current row per key. Invalid rows are kept for the quality checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.money import parse_price
from martflow.functions.text import clean_code, clean_text
from martflow.functions.times import day_of
from martflow.operators.revisions import current_rows, is_live
from martflow.sources.tables import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, Sources


def conform_customers(raw: DataFrame) -> DataFrame:
    return current_rows(CUSTOMERS, raw).select(
        "customer_id",
        clean_text("customer_name").alias("customer_name"),
        F.lower(clean_text("email")).alias("email"),
        clean_code("segment").alias("segment"),
        (~is_live()).alias("is_deleted"),
    )


def conform_orders(raw: DataFrame) -> DataFrame:
    return current_rows(ORDERS, raw).select(
        "order_id",
        "customer_id",
        clean_code("order_status").alias("order_status"),
        clean_code("sales_channel").alias("sales_channel"),
        "total",
        day_of("ordered_at").alias("order_date"),
    )


def conform_payments(raw: DataFrame) -> DataFrame:
    """Deduplicate and clean payments.

    Duplicates match in every column. ``order_id`` is in the key so filters on it are pushed down.
    """
    return raw.dropDuplicates([PAYMENTS.id_column, "order_id"]).select(
        "payment_id",
        "order_id",
        "product_id",
        "amount",
        clean_code("pay_method").alias("pay_method"),
        day_of("paid_at").alias("paid_date"),
        (F.col("amount") < 0).alias("is_refund"),
    )


def conform_products(raw: DataFrame) -> DataFrame:
    price_text = clean_text("price_text")
    return (
        current_rows(PRODUCTS, raw)
        .withColumn("price", parse_price(price_text))
        .select(
            "product_id",
            clean_text("product_name").alias("product_name"),
            clean_code("category").alias("category"),
            "price",
            (price_text.isNotNull() & F.col("price").isNull()).alias("bad_price"),
        )
    )


def conform(raw: Sources) -> Sources:
    transforms = {
        CUSTOMERS: conform_customers,
        ORDERS: conform_orders,
        PAYMENTS: conform_payments,
        PRODUCTS: conform_products,
    }
    return raw.map(lambda source, df: transforms[source](df))
