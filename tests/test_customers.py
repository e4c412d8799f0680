from datetime import date

import pytest
from pyspark.sql import functions as F

from martflow.customers.history import CustomerHistory
from martflow.customers.messages import build_messages, first_message, run_smoke_check
from martflow.customers.queries import customer_summary, udf_fallback
from martflow.operators.fallback import JVM_PATH, PYTHON_PATH, with_fallback
from martflow.session import HOT_KEY_MIN_ROWS, session_options
from tests.support import (
    parse_test_time,
    customer,
    frame,
    interrupted,
    order,
    payment,
    product,
    collect_sorted_rows,
    write_tables,
)


def test_late_arriving_revision_splits_existing_validity_period(spark, warehouse):
    def make_batch(*revisions):
        rows = (
            customer(1, segment, n, updated_at=parse_test_time(day))
            for n, segment, day in revisions
        )
        return frame(spark, "raw_customers", *rows)

    history = CustomerHistory(warehouse)
    history.apply(make_batch((1, "retail", "01-05"), (3, " Retail", "01-07")))
    assert collect_sorted_rows(history.read()) == [
        (1, 1, "RETAIL", False, parse_test_time("01-05"), None)
    ]
    late_df = make_batch((2, "staff", "01-09"))
    with interrupted(history.table, "merge"):
        history.apply(late_df)
    history.apply(late_df)
    assert collect_sorted_rows(history.read()) == [
        (1, 1, "RETAIL", False, parse_test_time("01-05"), parse_test_time("01-09")),
        (1, 2, "STAFF", False, parse_test_time("01-09"), parse_test_time("01-09")),
        (1, 3, "RETAIL", False, parse_test_time("01-09"), None),
    ]


@pytest.mark.parametrize("hot_rows, n_broadcasts", [(10_000, 0), (20, 1)])
def test_summary_deduplicates_orders_and_payments(
    spark, tmp_path, hot_rows, n_broadcasts
):
    customers = [customer(n, "retail") for n in range(1, 6)]
    orders = [
        order(1, "01-05", customer_id=2),
        order(1, "01-06", revision=2, total="7"),
        order(2, None, total=None),
        order(3, "01-07", customer_id=2),
        order(4, "01-08", customer_id=2),
        *(
            order(n, None, customer_id=customer_id)
            for n, customer_id in enumerate([3, 5, 9, None], start=5)
        ),
    ]
    categories = ["zinc", " Zinc ", "émail", " ", None]
    join_keys = [*[(1, 2)] * 30, *[(1, 0)] * 29, (2, 1), (3, 0), (3, 2), (3, 2)]
    join_keys += [
        (5, 3),
        (5, 4),
        (5, 9),
        (5, None),
        (6, 0),
        (7, 0),
        (8, 0),
        (99, 0),
        *[(None, 0)] * 30,
    ]
    payments = [
        payment(n, order_id, "1", product_id=product_id)
        for n, (order_id, product_id) in enumerate(join_keys)
    ]
    data_dir = write_tables(
        tmp_path,
        raw_customers=[*customers, *customers, customer(5, None, 2, is_deleted=True)],
        raw_orders=orders * 2,
        raw_payments=[*payments, *payments, payment(-1, 3) | {"amount": None}],
        raw_products=[product(n, category=name) for n, name in enumerate(categories)]
        * 2,
    )
    options = {
        HOT_KEY_MIN_ROWS.key: str(hot_rows),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_options(spark, options):
        summary_df = customer_summary(spark, data_dir)
        plan = spark.sql("EXPLAIN TABLE {rows}", rows=summary_df).first().plan
        assert collect_sorted_rows(summary_df) == [
            (1, 2, date(2026, 1, 6), 7, 60, "ZINC"),
            (2, 2, date(2026, 1, 8), 20, 3, "ÉMAIL"),
            (3, 1, None, 10, 4, None),
            (4, 0, None, 0, 0, None),
        ]
    assert plan.count("BroadcastExchange") == n_broadcasts


def test_single_row_failure_triggers_fallback_for_all_rows(spark):
    df = spark.range(1000).select(
        F.col("id").cast("string").alias("a"), F.lit("b").alias("b")
    )
    udf_result = build_messages(df, "a", "b", lambda a, b: f"{a}+{b}")
    fallback_result = build_messages(df, "a", "b", lambda a, b: f"{1 / (int(a) - 999)}")
    assert (udf_result.path_used, fallback_result.path_used) == (PYTHON_PATH, JVM_PATH)
    assert set(collect_sorted_rows(udf_result.rows, "message")) == {
        (f"{n}+b",) for n in range(1000)
    }
    assert collect_sorted_rows(fallback_result.rows, "message") == sorted(
        (f"{n} b",) for n in range(1000)
    )


def test_fallback_error_propagates(spark):
    primary, fallback = (
        F.raise_error(F.lit(text)).cast("string") for text in ("first", "second")
    )
    with pytest.raises(Exception, match="second"):
        with_fallback(spark.range(3), "message", primary, fallback)


def test_smoke_check_returns_same_message_on_both_paths(spark):
    udf_result = run_smoke_check(spark)
    fallback_result = run_smoke_check(spark, lambda a, b: 1 / 0)
    assert (udf_result.path_used, fallback_result.path_used) == (PYTHON_PATH, JVM_PATH)
    assert (
        first_message(udf_result)
        == first_message(fallback_result)
        == "Hello world from Spark worker"
    )


def test_udf_fallback_is_reported_when_all_messages_are_null(spark, tmp_path):
    result_df = udf_fallback(
        spark, write_tables(tmp_path, raw_customers=[customer(1, None)])
    )
    assert collect_sorted_rows(result_df) == [
        ("broken", 1, None, JVM_PATH),
        ("healthy", 1, None, PYTHON_PATH),
    ]
