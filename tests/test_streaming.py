"""Test streaming jobs with out-of-order input, cross-batch duplicates and pre-commit failures."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from martflow.registry import STREAM_JOBS
from martflow.sources.tables import Sources, table_path
from martflow.sources.warehouse import Warehouse
from martflow.streaming import spec_sql
from martflow.streaming.calls import OutageEpisodes
from martflow.streaming.history import replay_history
from martflow.streaming.job import read_file_stream
from martflow.streaming.mart import MartRefresh
from martflow.streaming.payments import OrderPaymentMatch, PaymentTotals
from tests.support import (
    arrow_table,
    assert_same_table,
    parse_test_time,
    make_call,
    customer,
    write_input_batch,
    query_duckdb,
    list_data_files,
    order,
    payment,
    collect_sorted_rows,
    create_sources,
)


def inject_failure_after_write(job):
    """Fail after writing a batch but before Spark commits it, so it is replayed on restart."""
    original_store = job.store

    def store_and_fail(batch, batch_id):
        original_store(batch, batch_id)
        raise InterruptedError("stopped by the test")

    job.store = store_and_fail
    return job


@pytest.fixture(scope="module")
def shuffled_results(spark, awkward_dir, tmp_path_factory):
    def run_job(name, work_dir):
        def create_job():
            warehouse = Warehouse(spark, str(work_dir / "warehouse"))
            return STREAM_JOBS[name](warehouse, Sources.read(spark, awkward_dir))

        for part in range(3):
            for table in create_job().inputs:
                write_input_batch(
                    work_dir,
                    table,
                    pq.read_table(table_path(awkward_dir, table))[part::3],
                )
            if part == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    inject_failure_after_write(create_job()).catch_up(str(work_dir))
            else:
                create_job().catch_up(str(work_dir))
        return create_job().result().toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in STREAM_JOBS
        }


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_result_matches_sql_spec_with_out_of_order_input_and_restart(
    shuffled_results, awkward_dir, name
):
    prefix = "INCREMENTAL" if name == MartRefresh.name else "STREAM"
    expected = query_duckdb(awkward_dir, getattr(spec_sql, f"{prefix}_{name.upper()}"))
    assert_same_table(shuffled_results[name].result(), expected)


def test_running_mart_refresh_rewrites_only_affected_partitions(
    spark, warehouse, tmp_path
):
    def write_orders(*rows):
        write_input_batch(tmp_path, "raw_orders", arrow_table("raw_orders", rows))

    job = MartRefresh(warehouse, create_sources(spark))
    write_orders(*(order(day, f"03-0{day}", revision=2) for day in (1, 2, 3)))
    query = job.watch(str(tmp_path), every="200 milliseconds")
    try:
        query.processAllAvailable()
        files_before = list_data_files(job.mart.table.location)
        write_orders(
            order(1, "03-05", revision=3), order(2, None, revision=3), order(3, "03-09")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "order_date") == [
        (date(2026, 3, 3),),
        (date(2026, 3, 5),),
    ]
    [(unchanged_file, _)] = (
        list_data_files(job.mart.table.location).items() & files_before.items()
    )
    assert "order_date=2026-03-03" in unchanged_file


def test_payment_totals_drop_duplicates_and_keep_late_rows(warehouse, tmp_path):
    def make_payment(payment_id, ingested):
        return payment(
            payment_id, 1, ingested=ingested, paid_at=parse_test_time("01-01")
        )

    job = PaymentTotals(warehouse)
    first_batch = [make_payment(1, "01-01"), make_payment(2, "03-01")]
    for rows in (
        first_batch,
        [*first_batch, make_payment(3, "02-15"), make_payment(4, "01-15")],
    ):
        write_input_batch(tmp_path, "raw_payments", arrow_table("raw_payments", rows))
        job.catch_up(str(tmp_path))
    assert collect_sorted_rows(job.result(), "window_start", "n_payments") == [
        (parse_test_time("01-01"), 4)
    ]


def test_running_mart_refresh_reads_new_payment_and_customer_files(
    spark, warehouse, tmp_path
):
    job = MartRefresh(warehouse, Sources.read(spark, str(tmp_path)))
    for n, segment in ((1, "retail"), (2, "staff")):
        customer_row = customer(n, segment)
        order_row = order(n, "03-01", customer_id=n)
        write_input_batch(
            tmp_path,
            "raw_customers.parquet",
            arrow_table("raw_customers", [customer_row]),
        )
        write_input_batch(
            tmp_path,
            "raw_payments.parquet",
            arrow_table("raw_payments", [payment(n, n)]),
        )
        write_input_batch(
            tmp_path, "raw_orders", arrow_table("raw_orders", [order_row])
        )
        job.catch_up(str(tmp_path))
    assert collect_sorted_rows(job.result(), "segment", "paid_total") == [
        ("RETAIL", 10),
        ("STAFF", 10),
    ]


def test_late_call_merges_outage_episodes_across_month_boundary(warehouse, tmp_path):
    job = OutageEpisodes(warehouse)
    for timestamps in (["01-31 23:55", "02-01 00:15"], ["02-01 00:05"]):
        calls = [
            make_call(int(ts[-2:]), http_code=None, started_at=parse_test_time(ts))
            for ts in timestamps
        ]
        write_input_batch(tmp_path, "query_calls", arrow_table("query_calls", calls))
        job.catch_up(str(tmp_path))
    assert collect_sorted_rows(job.result()) == [
        (
            1,
            "prod",
            parse_test_time("01-31 23:55"),
            parse_test_time("02-01 00:15"),
            3,
            3,
        )
    ]


@pytest.mark.parametrize("n_payment_files", [1, 4])
def test_replay_history_reads_multi_file_sources_in_place(
    warehouse, awkward_dir, tmp_path, n_payment_files
):
    for table, n_files in (("raw_orders", 5), ("raw_payments", n_payment_files)):
        rows = pq.read_table(table_path(awkward_dir, table))
        for part in range(n_files):
            write_input_batch(tmp_path, f"{table}.parquet", rows[part::n_files])
    result = replay_history(OrderPaymentMatch(warehouse), str(tmp_path))
    assert_same_table(
        result.toArrow(), query_duckdb(awkward_dir, spec_sql.STREAM_ORDER_PAYMENT_MATCH)
    )
    warehouse_dir = Path(warehouse.root)
    assert len(list(warehouse_dir.glob("checkpoints/*/commits/[0-9]"))) >= 3
    copied_tables = [folder.name for folder in warehouse_dir.glob("inbox/*")]
    assert copied_tables == (["raw_payments"] if n_payment_files == 1 else [])


def test_backlog_can_be_processed_one_batch_at_a_time(spark, warehouse, tmp_path):
    for payment_id in range(2):
        rows = arrow_table(
            "raw_payments", [payment(payment_id, 1, paid_at=parse_test_time("01-01"))]
        )
        write_input_batch(tmp_path, "raw_payments", rows)
    job, counts = PaymentTotals(warehouse), []
    for _ in range(3):
        job.run_one_batch(
            read_file_stream(spark, f"{tmp_path}/raw_payments", "raw_payments", 1)
        )
        counts.append(job.result().first().n_payments)
    assert counts == [1, 2, 2]


def test_late_file_with_old_modification_time_is_processed(warehouse, tmp_path):
    job = PaymentTotals(warehouse)
    for i, mtime in enumerate((2_000_000_000, 1_000_000_000)):
        rows = arrow_table(
            "raw_payments", [payment(i, 1, paid_at=parse_test_time("01-01"))]
        )
        write_input_batch(tmp_path, "raw_payments", rows)
        os.utime(tmp_path / "raw_payments" / f"{i}.parquet", (mtime, mtime))
        job.catch_up(str(tmp_path))
    assert collect_sorted_rows(job.result(), "n_payments") == [(2,)]
