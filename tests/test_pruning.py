"""Tests that pruning affects only the amount of data read and shuffled, never the results."""

import random
from datetime import date

import pytest

from martflow.ingest.conform import conform
from martflow.ingest.merges import CurrentOrders
from martflow.mart.late_data import find_affected_days
from martflow.mart.metrics import (
    MART_SOURCES,
    orders_mart_for_days,
    orders_mart,
    filter_sources_for_days,
)
from martflow.operators.pruning import IdFilter
from martflow.sources.progress import WatermarkStore
from tests.support import (
    parse_test_time,
    customer,
    frame,
    order,
    payment,
    collect_sorted_rows,
    create_sources,
)

RNG = random.Random(9)
ID_SETS = {
    "none": [],
    "only null": [None],
    "word borders": [-65, -64, -1, 0, 63, 64, None],
    "extremes": [-(2**63), 2**63 - 1],
    "scattered": [RNG.getrandbits(63) for _ in range(200)],
    "dense": list(range(100, 2000, 2)),
}


def ids(spark, values):
    return spark.createDataFrame([(value,) for value in values], "id bigint")


@pytest.mark.parametrize("name", ID_SETS)
def test_undersized_bitmap_has_no_false_negatives_or_lost_rows(spark, name):
    target_ids = ID_SETS[name]
    df = ids(spark, [*target_ids, *target_ids, None, *range(-100, 3000)])
    id_filter = IdFilter(ids(spark, target_ids), "id", max_words=2)
    matched, unmatched = (
        collect_sorted_rows(filter_fn(df))
        for filter_fn in (id_filter.matching, id_filter.others)
    )
    assert {(value,) for value in target_ids if value is not None} <= set(matched)
    assert not set(matched) & set(unmatched)
    assert len(matched) + len(unmatched) == df.count()


def test_bitmap_with_sufficient_capacity_is_exact(spark):
    target_ids_df = ids(spark, [-70, -1, 5, 63, 64, 2999])
    assert collect_sorted_rows(
        IdFilter(target_ids_df, "id").matching(spark.range(-100, 4000))
    ) == collect_sorted_rows(target_ids_df)


@pytest.fixture
def raw(spark):
    """Return sources with one order, payment and customer per day, plus one late row each."""
    days = range(1, 9)
    return create_sources(
        spark,
        orders=[order(n, f"03-0{n}", customer_id=n) for n in days]
        + [order(1, "03-09", revision=2, ingested="03-10")],
        payments=[payment(n, n) for n in days] + [payment(9, 4, ingested="03-10")],
        customers=[customer(n, "retail") for n in days]
        + [customer(7, "staff", 2, "03-10")],
    )


def test_reload_prunes_sources_to_requested_days(raw):
    days = [date(2026, 3, 1), date(2026, 3, 7)]
    pruned_sources = filter_sources_for_days(raw, days)
    assert collect_sorted_rows(pruned_sources.orders, "order_id") == [(1,), (1,), (7,)]
    assert collect_sorted_rows(pruned_sources.payments, "order_id") == [(1,), (7,)]
    assert collect_sorted_rows(pruned_sources.customers, "customer_id") == [
        (1,),
        (7,),
        (7,),
    ]
    full_mart_rows = collect_sorted_rows(orders_mart(conform(raw)))
    assert collect_sorted_rows(orders_mart_for_days(raw, days)) == [
        row for row in full_mart_rows if row[0] in days
    ]


def test_finds_days_affected_by_late_rows_in_every_source(warehouse, raw):
    watermarks = WatermarkStore(warehouse, "seen")
    watermarks.record(
        watermarks.compare(raw.ingested_before(parse_test_time("03-09")), MART_SOURCES)
    )
    assert [
        day.day for day in find_affected_days(watermarks.compare(raw, MART_SOURCES))
    ] == [1, 4, 7, 9]


def test_merge_preserves_rows_absent_from_batch(spark, warehouse):
    orders = CurrentOrders(warehouse)
    orders.merge(
        frame(spark, "raw_orders", *(order(n, None, revision=2) for n in range(5))), 1
    )
    changes = order(1, None, revision=3), order(3, None, revision=1), order(9, None)
    orders.merge(frame(spark, "raw_orders", *changes), 2)
    stored_rows = collect_sorted_rows(
        orders.read(), "order_id", "revision", "last_batch"
    )
    assert stored_rows == [
        (0, 2, 1),
        (1, 3, 2),
        (2, 2, 1),
        (3, 2, 1),
        (4, 2, 1),
        (9, 1, 2),
    ]
