from decimal import Decimal

import pytest

from martflow.ingest.extract import LandingZone
from martflow.ingest.feeds import (
    ORDER_FEED,
    PAYMENT_FEED,
    FeedLoader,
    profile_order_feed_schema,
)
from martflow.ingest.merges import CurrentCustomers, CurrentOrders
from martflow.sources.journal import Journal
from tests.support import (
    parse_test_time,
    customer,
    frame,
    interrupted,
    landed_lines,
    order,
    collect_sorted_rows,
    create_sources,
)


def test_extract_ingests_rows_exactly_once_across_interruptions_and_reruns(
    spark, warehouse
):
    duplicates = [order(1, "01-01", ingested="01-02")] * 2
    orders = [*duplicates, order(2, None, ingested="03-01")]
    raw = create_sources(spark, orders=orders, customers=[customer(1, " ")])
    with interrupted(Journal, "append"):
        LandingZone(warehouse).extract(raw)
    landing = LandingZone(warehouse)
    assert landing.extract(raw, before=parse_test_time("03-01"))["orders"] == 2
    assert not any(landing.extract(raw, before=parse_test_time("03-01")).values())
    assert landing.extract(raw) == {
        "customers": 0,
        "orders": 1,
        "payments": 0,
        "products": 0,
    }
    assert not any(landing.extract(raw).values())
    assert collect_sorted_rows(landing.read().orders) == collect_sorted_rows(raw.orders)
    assert collect_sorted_rows(landing.read().customers) == collect_sorted_rows(
        raw.customers
    )


def test_order_feed_quarantines_raw_malformed_lines_and_is_idempotent(spark, warehouse):
    # Synthetic test data: a valid line and a deliberately truncated copy.
    valid_line = '{"order_id":"x","order_id":1,"total":"-1.5","order_date":"04-03-2026","status":"new"}'
    lines_df = landed_lines(spark, "orders", valid_line, valid_line, valid_line[:9])
    loader = FeedLoader(warehouse, ORDER_FEED)
    assert [loader.load(lines_df), loader.load(lines_df)] == [3, 0]
    accepted_rows = collect_sorted_rows(
        loader.accepted.read(), "order_id", "status", "total"
    )
    assert accepted_rows == [(1, "new", Decimal("-1.5"))] * 2
    assert collect_sorted_rows(loader.quarantine.read()) == [
        (2, "partner.txt", valid_line[:9], "malformed")
    ]


def test_payment_feed_deduplicates_across_reruns_and_interruptions(spark, warehouse):
    lines = ["1,9,5,04-03-2026,", "01,9,6,04-03-2026,"]
    lines += ['1,9,7,04-03-2026,""', '2,9,8,04-03-2026,"a""b"']
    loader = FeedLoader(warehouse, PAYMENT_FEED)
    with interrupted(loader.quarantine, "append"):
        loader.load(landed_lines(spark, "payments", *lines[:2]))
    lines_df = landed_lines(spark, "payments", *lines)
    assert [loader.load(lines_df), loader.load(lines_df)] == [3, 0]
    assert collect_sorted_rows(
        loader.verdicts(), "line_id", "verdict", "amount", "memo"
    ) == [
        (0, "accepted", 5, None),
        (1, "duplicate", None, None),
        (2, "duplicate", None, None),
        (3, "accepted", 8, 'a"b'),
    ]


def test_duplicate_json_key_is_counted_once_using_last_value(spark):
    line = '{"total":"1","t\\u006ftal":1,"Total":null,"":{"inner":1}}'
    lines_df = landed_lines(spark, "orders", line)
    assert collect_sorted_rows(
        profile_order_feed_schema(lines_df), "member_name", "json_type", "n_lines"
    ) == [
        ("", "object", 1),
        ("Total", "null", 1),
        ("total", "number", 1),
    ]


def test_order_upsert_replaces_entire_row_only_for_higher_revisions(spark, warehouse):
    def merge_batch(batch_no, *rows):
        CurrentOrders(warehouse).merge(frame(spark, "raw_orders", *rows), batch_no)

    def read_stored_rows():
        orders_df = CurrentOrders(warehouse).read()
        return collect_sorted_rows(
            orders_df, "revision", "total", "first_batch", "last_batch"
        )

    merge_batch(5, order(1, "01-01", revision=2))
    merge_batch(
        2, order(1, "01-01", revision=2), order(1, "01-01", revision=1, total="99")
    )
    with interrupted(Journal, "append"):
        merge_batch(7, order(1, None, revision=3, total=None))
    assert read_stored_rows() == [(2, 10, 5, 5)]
    merge_batch(7, order(1, None, revision=3, total=None))
    assert read_stored_rows() == [(3, None, 5, 7)]


@pytest.mark.parametrize(
    "arrivals, expected", [((1, 2, 1), []), ((2, 1), []), ((3, 2), [(3,)])]
)
def test_only_higher_revision_restores_deleted_customer(
    spark, warehouse, arrivals, expected
):
    for revision in arrivals:
        row = customer(
            1, "retail", revision, is_deleted=True if revision == 2 else None
        )
        CurrentCustomers(warehouse).merge(frame(spark, "raw_customers", row))
    assert (
        collect_sorted_rows(CurrentCustomers(warehouse).read(), "revision") == expected
    )
