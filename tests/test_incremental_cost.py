"""Tests that incremental job I/O scales with the affected data rather than the history size."""

from datetime import date

import pytest

from martflow.ingest.extract import LandingZone
from martflow.mart.reload import orders_mart_reload
from martflow.mart.stored import StoredMart
from martflow.sources.schemas import SCHEMAS
from martflow.sources.tables import ORDERS, PAYMENTS, create_empty_df
from martflow.sources.warehouse import Warehouse
from martflow.streaming.mart import MartRefresh
from martflow.streaming.payments import OrderPaymentMatch
from tests.support import (
    parse_test_time,
    frame,
    order,
    payment,
    collect_sorted_rows,
    rows_read_and_written,
    create_sources,
)

ORDERS_PER_DAY = 4000


def generate_order_history(spark, n_days):
    """Generate orders dated before 1 March, each with a negative ID and one payment."""
    timestamp_expr = (
        f"timestamp_ntz '2026-02-28' + make_dt_interval(int(id div {ORDERS_PER_DAY}))"
    )
    ids_df = spark.range(1 - n_days * ORDERS_PER_DAY, 0, numPartitions=2)
    common_exprs = "id AS order_id", f"{timestamp_expr} AS ingested_at"
    tables = {
        "orders": ids_df.selectExpr(
            *common_exprs, "1 AS revision", f"{timestamp_expr} AS ordered_at"
        ),
        "payments": ids_df.selectExpr(
            *common_exprs, "id AS payment_id", f"{timestamp_expr} AS paid_at"
        ),
    }
    for name, df in tables.items():
        empty_df = create_empty_df(spark, SCHEMAS[f"raw_{name}"])
        tables[name] = empty_df.unionByName(df, allowMissingColumns=True)
    return create_sources(spark).replace(**tables)


@pytest.mark.parametrize("kind", [MartRefresh, OrderPaymentMatch])
def test_small_batch_io_stays_bounded_with_ten_times_more_history(
    spark, tmp_path, kind
):
    def measure_batch_io(n_days):
        warehouse = Warehouse(spark, str(tmp_path / str(n_days)))
        job = (
            kind(warehouse, create_sources(spark))
            if kind is MartRefresh
            else kind(warehouse)
        )
        history = generate_order_history(spark, n_days)
        n_inputs = len(kind.inputs)
        job.store(job.transform(*[history.orders, history.payments][:n_inputs]), 0)
        oldest_id = 1 - n_days * ORDERS_PER_DAY
        orders_df = frame(
            spark,
            "raw_orders",
            order(1, "03-01"),
            order(oldest_id, "03-01", revision=2),
        )
        payment_rows = (
            payment(n, n, paid_at=parse_test_time("03-07")) for n in (1, oldest_id)
        )
        payments_df = frame(spark, "raw_payments", *payment_rows)
        with rows_read_and_written(spark) as io_counts:
            job.store(job.transform(*[orders_df, payments_df][:n_inputs]), 1)
        return io_counts

    short_history_io = measure_batch_io(5)
    long_history_io = measure_batch_io(50)
    assert 0 < long_history_io["read"] < 2 * short_history_io["read"]
    assert long_history_io["written"] == short_history_io["written"] < 10


def test_single_day_reload_from_landing_zone_reads_far_less_than_full_build(
    spark, warehouse
):
    history = generate_order_history(spark, 60)
    landing = LandingZone(warehouse)
    moved_order_df = frame(
        spark, "raw_orders", order(-ORDERS_PER_DAY, "03-05", 2, ingested="03-05")
    )
    for source in (ORDERS, PAYMENTS):
        landing.extract_one(source, history)
    landing.extract_one(
        ORDERS, history.replace(orders=history.orders.union(moved_order_df))
    )
    mart = StoredMart(warehouse)
    reload = orders_mart_reload(mart, landing.read(dated=True))
    with rows_read_and_written(spark) as io_counts:
        reload.run_for("27-02-2026")
    stored_rows = collect_sorted_rows(mart.read(), "order_date", "n_orders")
    assert stored_rows == [(date(2026, 2, 27), ORDERS_PER_DAY - 1)]
    assert io_counts["read"] < 2 * 60 * ORDERS_PER_DAY / 10
