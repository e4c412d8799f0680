"""Tests for partition rewrites and failure recovery in reloads, backfills and late-data runs."""

from datetime import date

import pytest

from martflow.functions.times import launch_date_text
from martflow.ingest.conform import conform
from martflow.mart.late_data import refresh_late_data
from martflow.mart.metrics import MART_SOURCES, orders_mart_for_days, orders_mart
from martflow.mart.reload import backfill, orders_mart_reload
from martflow.mart.sketches import CustomerSketches
from martflow.mart.stored import StoredMart
from martflow.plans.saved_queries import SavedQueries
from martflow.sources.journal import Journal
from martflow.sources.tables import Sources
from tests.support import (
    parse_test_time,
    customer,
    with_failing_column,
    list_data_files,
    interrupted,
    order,
    payment,
    collect_sorted_rows,
    create_sources,
)

INITIAL_ORDERS = [order(day, f"03-0{day}", customer_id=day) for day in (1, 2, 3, 4, 5)]


def march_dates(*days):
    return [date(2026, 3, day) for day in days]


def orders_per_day(mart):
    return {
        day.day: n
        for day, n in collect_sorted_rows(mart.read(), "order_date", "n_orders")
    }


def get_unchanged_days(mart, files_before):
    unchanged_files = (
        list_data_files(mart.table.location).items() & files_before.items()
    )
    return sorted(int(path.split("/")[-2][-2:]) for path, _ in unchanged_files)


@pytest.fixture
def mart(spark, warehouse):
    stored_mart = StoredMart(warehouse)
    stored_mart.build(create_sources(spark, orders=INITIAL_ORDERS))
    return stored_mart


@pytest.fixture
def later(spark):
    """Return sources with one new order per day, except 2 March, whose order moves to 9 March."""
    new_orders = [
        order(10 + day, f"03-0{day}", ingested="03-10") for day in (1, 3, 4, 5)
    ]
    moved_order = order(2, "03-09", revision=2, ingested="03-10")
    return create_sources(spark, orders=[*INITIAL_ORDERS, *new_orders, moved_order])


def test_reload_overwrites_one_partition_and_is_idempotent(mart, later):
    files_before = list_data_files(mart.table.location)
    reload = orders_mart_reload(mart, later)
    for _ in range(2):
        report = reload.run(
            logical_date=parse_test_time("03-04 23:55"),
            execution_date=parse_test_time("03-01"),
        )
        assert (report.status, report.n_rows) == ("finished", 1)
        assert report.params == {"launch_date": "04-03-2026"}
        assert orders_per_day(mart) == {1: 1, 2: 1, 3: 1, 4: 2, 5: 1}
    assert get_unchanged_days(mart, files_before) == [1, 2, 3, 5]


def test_reload_clears_partition_with_no_remaining_orders(mart, later):
    assert (
        orders_mart_reload(mart, later)
        .run(execution_date=parse_test_time("03-02"))
        .n_rows
        == 0
    )
    assert orders_per_day(mart) == {1: 1, 3: 1, 4: 1, 5: 1}


def test_invalid_requests_and_failed_queries_leave_mart_unchanged(mart, later):
    files_before = list_data_files(mart.table.location)
    reload = orders_mart_reload(
        mart, later.replace(orders=with_failing_column(later.orders, "total"))
    )
    with pytest.raises(ValueError, match="logical date"):
        reload.run()
    with pytest.raises(ValueError, match="calendar"):
        reload.run_for("31-02-2026")
    with pytest.raises(Exception, match="made to fail"):
        reload.run_for("04-03-2026")
    assert reload.saved.runs.last()["status"] == "failed"
    with pytest.raises(ValueError, match="reversed"):
        backfill(mart, later, "04-03-2026", "01-03-2026", "repair")
    with pytest.raises(ValueError, match="calendar"):
        backfill(mart, later, "01-02-2026", "30-02-2026", "repair")
    assert list_data_files(mart.table.location) == files_before


def test_daily_build_and_saved_query_match_full_build(spark, warehouse, awkward_dir):
    raw = Sources.read(spark, awkward_dir)
    saved_queries = SavedQueries(warehouse)
    full_mart_rows = collect_sorted_rows(orders_mart(conform(raw)))
    for day in (date(1969, 12, 31), date(2026, 2, 28), date(2026, 3, 8)):
        expected = [row for row in full_mart_rows if row[0] == day]
        params = {"launch_date": launch_date_text(day)}
        inputs = raw.by_table_name(*MART_SOURCES)
        assert expected
        assert collect_sorted_rows(orders_mart_for_days(raw, [day])) == expected
        assert (
            collect_sorted_rows(
                saved_queries.run(
                    saved_queries.install("orders_mart_day"), params, inputs
                )
            )
            == expected
        )


def test_backfill_resumes_and_stays_within_date_range(mart, later):
    def run_backfill(**options):
        return backfill(mart, later, "01-03-2026", "04-03-2026", "repair", **options)

    assert run_backfill(max_days=2).remaining == march_dates(3, 4)
    assert orders_per_day(mart) == {1: 2, 3: 1, 4: 1, 5: 1}
    files_before = list_data_files(mart.table.location)
    with interrupted(Journal, "append"):
        run_backfill(days_per_step=1)
    resumed = run_backfill()
    assert (resumed.skipped, resumed.rebuilt, resumed.remaining) == (
        march_dates(1, 2),
        march_dates(3, 4),
        [],
    )
    assert orders_per_day(mart) == {1: 2, 3: 2, 4: 2, 5: 1}
    assert get_unchanged_days(mart, files_before) == [1, 5]
    assert run_backfill().rebuilt == []


def test_late_data_refresh_rewrites_only_changed_partitions(spark, mart):
    raw = create_sources(
        spark,
        orders=[
            *INITIAL_ORDERS,
            order(1, "03-09", revision=2, ingested="03-10"),
            order(
                4,
                "03-04",
                revision=2,
                customer_id=4,
                ingested="03-10",
                note="same figures",
            ),
            order(5, "03-08", revision=0, ingested="03-10"),
        ],
        payments=[payment(1, order_id=2)],
        customers=[customer(3, "retail"), customer(5, " ")],
    )
    files_before = list_data_files(mart.table.location)
    report = refresh_late_data(mart, raw)
    assert (report.touched, report.rewritten) == (
        march_dates(1, 2, 3, 4, 9),
        march_dates(1, 2, 3, 9),
    )
    assert collect_sorted_rows(mart.read()) == collect_sorted_rows(
        orders_mart(conform(raw))
    )
    assert get_unchanged_days(mart, files_before) == [4, 5]
    files_after = list_data_files(mart.table.location)
    assert refresh_late_data(StoredMart(mart.warehouse), raw).touched == []
    assert list_data_files(mart.table.location) == files_after


def test_late_data_refresh_repairs_partition_of_intermediate_order_revision(
    spark, mart
):
    intermediate_orders = [
        *INITIAL_ORDERS,
        order(1, "03-07", revision=2, ingested="03-10"),
    ]
    orders_mart_reload(mart, create_sources(spark, orders=intermediate_orders)).run_for(
        "07-03-2026"
    )
    raw = create_sources(
        spark,
        orders=[*intermediate_orders, order(1, "03-08", revision=3, ingested="03-11")],
    )
    refresh_late_data(mart, raw)
    assert collect_sorted_rows(mart.read()) == collect_sorted_rows(
        orders_mart(conform(raw))
    )


def test_late_data_refresh_handles_reverted_segment_change(spark, mart):
    customer_updates = [customer(1, "staff", ingested="03-10")]
    with interrupted(Journal, "append"):
        refresh_late_data(
            mart,
            create_sources(spark, orders=INITIAL_ORDERS, customers=customer_updates),
        )
    reverted_customer = customer(1, None, revision=2, ingested="03-11")
    raw = create_sources(
        spark, orders=INITIAL_ORDERS, customers=[*customer_updates, reverted_customer]
    )
    refresh_late_data(mart, raw)
    assert collect_sorted_rows(mart.read()) == collect_sorted_rows(
        orders_mart(conform(raw))
    )


def test_sketch_reload_updates_rollup_totals(spark, warehouse, later):
    sketches = CustomerSketches(warehouse)
    sketches.build(conform(create_sources(spark, orders=INITIAL_ORDERS)).orders)
    sketches.reload(conform(later).orders, march_dates(1, 2, 3))
    assert collect_sorted_rows(sketches.rollup().filter("grain = 'all'")) == [
        ("all", date(2026, 3, 1), 6, 4)
    ]
