"""Tests for the output tables of jobs that quarantine invalid rows, including after reruns."""

from datetime import date

import pytest

from martflow.calls.responses import ResponseArchive
from martflow.quality.quarantine import OrderQuarantine
from martflow.sources.catalog_table import WholeTable
from martflow.sources.journal import Journal
from tests.support import (
    make_call,
    customer,
    with_failing_column,
    frame,
    interrupted,
    order,
    collect_sorted_rows,
    create_sources,
)

AS_OF = date(2026, 3, 31)


def test_rerun_moves_full_order_rows_between_clean_and_quarantine_tables(
    spark, warehouse
):
    def build_sources(*orders):
        return create_sources(
            spark, customers=[customer(1, None, is_deleted=True)], orders=orders
        )

    valid_order = order(1, "03-31")
    invalid_order = order(2, "04-01", total="-1", customer_id=9, note="a\nb")
    tables = OrderQuarantine(warehouse)
    tables.rebuild(build_sources(valid_order, invalid_order, invalid_order), AS_OF)
    [invalid_row] = collect_sorted_rows(build_sources(invalid_order).orders)
    reasons = "unknown_customer,negative_total,future_date"
    assert collect_sorted_rows(tables.quarantined.read()) == [(*invalid_row, reasons)]

    revised_sources = build_sources(
        valid_order,
        invalid_order,
        order(1, None, revision=2),
        order(2, "03-01", revision=2),
    )
    with pytest.raises(Exception, match="made to fail"):
        tables.rebuild(
            revised_sources.replace(
                orders=with_failing_column(revised_sources.orders, "total")
            ),
            AS_OF,
        )
    assert collect_sorted_rows(tables.clean.read()) == collect_sorted_rows(
        build_sources(valid_order).orders
    )
    tables.rebuild(revised_sources, AS_OF)
    assert collect_sorted_rows(tables.placement()) == [
        (1, 2, True, "missing_date"),
        (2, 2, False, None),
    ]


def test_interrupted_rebuild_leaves_order_in_exactly_one_table(spark, warehouse):
    def build_sources(day):
        return create_sources(
            spark, customers=[customer(1, None)], orders=[order(1, day)]
        )

    tables = OrderQuarantine(warehouse)
    tables.rebuild(build_sources("03-01"), AS_OF)
    with interrupted(Journal, "append"):
        tables.rebuild(build_sources(None), AS_OF)
    assert collect_sorted_rows(
        OrderQuarantine(warehouse).placement(), "is_quarantined"
    ) == [(False,)]
    with interrupted(WholeTable, "_reopen"):
        tables.rebuild(build_sources(None), AS_OF)
    assert collect_sorted_rows(
        OrderQuarantine(warehouse).placement(), "is_quarantined"
    ) == [(True,)]


def test_responses_are_decoded_or_quarantined_with_raw_body(spark, warehouse):
    # Synthetic test data: a valid response body and a deliberately truncated copy.
    body = '{"results":[{"error":"0","events":[{"event":"row","data":{"n":1}}]}]}'
    calls_df = frame(
        spark,
        "query_calls",
        *[make_call(1, body), make_call(2, body[:9]), make_call(3, None)] * 2
    )
    archive = ResponseArchive(warehouse)
    for _ in range(2):
        archive.rebuild(calls_df)
    assert collect_sorted_rows(archive.decoded.read()) == [
        (1, None, [('"0"', [("row", '{"n":1}')])])
    ]
    assert collect_sorted_rows(archive.quarantine.read()) == [(2, body[:9]), (3, None)]
