"""Check the core queries on small inputs against hand-computed results.

All names, addresses and hosts are synthetic.
"""

from datetime import date
from decimal import Decimal

import pytest

from martflow.registry import all_queries
from tests.support import (
    NEW_YEAR,
    parse_test_time,
    make_call,
    customer,
    order,
    payment,
    product,
    collect_sorted_rows,
    write_tables,
)

MARCH_1 = date(2026, 3, 1)
MARCH_2 = date(2026, 3, 2)
READY = '{"status":"RUNNING","connect_url":"sc://one"}'


def poll(job_id, attempt, payload):
    common_fields = {"run_id": 1, "cluster_name": "main", "polled_at": NEW_YEAR}
    return {"job_id": job_id, "attempt": attempt, "payload": payload, **common_fields}


def run(run_id, logical_date, execution_date):
    common_fields = {
        "workflow_id": 1,
        "workflow_kind": "session",
        "started_at": NEW_YEAR,
    }
    timestamps = {
        "logical_date": parse_test_time(logical_date),
        "execution_date": parse_test_time(execution_date),
    }
    return {"run_id": run_id, **timestamps, **common_fields}


def make_task_run(run_id, ended_at):
    timestamps = {
        "started_at": parse_test_time("03-02 10:00"),
        "ended_at": parse_test_time(ended_at),
    }
    return {"run_id": run_id, "task_name": "create", **timestamps}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    card_payment = payment(
        1, 1, "7.50", product_id=1, pay_method=" card", paid_at=parse_test_time("03-02")
    )
    request_id_headers = [{"header_name": "X-Request-ID", "header_value": "r1"}]
    data_dir = write_tables(
        tmp_path_factory.mktemp("examples"),
        raw_customers=[
            customer(1, "retail", customer_name="Old", email="old@example.com"),
            customer(1, " café ", 2, customer_name="  ", email=" Zoë@Example.COM"),
            customer(2, None, is_deleted=True),
        ],
        raw_orders=[
            order(1, "02-27", total="99", order_status="new", ingested="02-27"),
            *[order(1, "03-01", 2, order_status=" Shipped", ingested="03-02")] * 2,
            order(2, "03-01", total="-2.25", sales_channel="\tweb", ingested="03-02"),
            order(3, "03-01", total=None, customer_id=9, ingested="03-02"),
            order(4, None, customer_id=None),
        ],
        raw_payments=[
            card_payment,
            card_payment,
            payment(2, 1, "-1", product_id=9),
            payment(3, 9),
        ],
        raw_products=[
            product(1, product_name=" Tea", category="thé", price_text=" -1,005 "),
            product(2, price_text="1e3"),
            product(3, price_text=" "),
        ],
        job_polls=[
            *(poll(1, 1, '{"status":"RUNNING"}'), poll(1, 3, READY), poll(1, 4, None)),
            *(poll(2, 2, '{"status":"DONE"}'), poll(2, 3, READY)),
            *(poll(3, 1, READY.lower()), poll(3, 61, READY), poll(4, 60, "[]")),
        ],
        query_calls=[
            make_call(1, None, http_code=None, url="https://me@API.example:443/run"),
            make_call(2, "", http_code=502, url="no scheme"),
            make_call(
                3,
                "",
                http_code=500,
                url="http://b.example?x=1",
                headers=request_id_headers,
            ),
            *(
                make_call(4, " ", http_code=404),
                make_call(5),
                make_call(6, http_code=500, environment="Prod"),
            ),
        ],
        workflow_runs=[
            run(1, "03-04 23:55", "03-01"),
            run(2, None, "03-04 23:55"),
            run(3, None, None),
        ],
        task_runs=[
            make_task_run(1, "03-02 10:01"),
            make_task_run(2, "03-02 10:05"),
            make_task_run(3, None),
            make_task_run(4, "03-01"),
        ],
    )
    return lambda name: all_queries()[name](spark, data_dir)


EXPECTED = {
    "transform_customers": [
        (1, None, "zoë@example.com", "CAFÉ", False),
        (2, None, None, None, True),
    ],
    "transform_orders": [
        (1, 1, "SHIPPED", None, 10, MARCH_1),
        (2, 1, None, "\tWEB", -2.25, MARCH_1),
        (3, 9, None, None, None, MARCH_1),
        (4, None, None, None, 10, None),
    ],
    "transform_payments": [
        (1, 1, 1, 7.5, "CARD", MARCH_2, False),
        (2, 1, 9, -1, None, None, True),
        (3, 9, None, 10, None, None, False),
    ],
    "transform_products": [
        (1, "Tea", "THÉ", Decimal("-1.01"), False),
        (2, None, None, None, True),
        (3, None, None, None, False),
    ],
    "aggregate_metrics": [
        (MARCH_1, "CAFÉ", 2, 1, 7.75, 6.5),
        (MARCH_1, "UNKNOWN", 1, 1, 0, 0),
    ],
    "check_completeness": [
        ("customers", "customer_name", 1, 1, False),
        ("customers", "segment", 1, 0, True),
        ("orders", "customer_id", 4, 1, False),
        ("orders", "order_status", 4, 3, False),
        ("orders", "ordered_at", 4, 1, False),
        ("orders", "total", 4, 1, False),
        ("payments", "amount", 3, 0, True),
        ("payments", "order_id", 3, 0, True),
        ("payments", "paid_at", 3, 2, False),
        ("payments", "product_id", 3, 1, False),
        ("products", "category", 3, 2, False),
        ("products", "price_text", 3, 1, False),
        ("products", "product_name", 3, 2, False),
    ],
    "check_consistency": [
        ("customers", "duplicate_key", 3, 0, True),
        ("orders", "duplicate_key", 6, 1, False),
        ("orders", "unknown_customer", 3, 1, False),
        ("payments", "duplicate_key", 4, 1, False),
        ("payments", "unknown_order", 3, 1, False),
        ("payments", "unknown_product", 2, 1, False),
        ("products", "duplicate_key", 3, 0, True),
    ],
    "job_readiness": [
        (1, "ready", 3, "sc://one"),
        (2, "failed", 2, None),
        (3, "timed_out", None, None),
        (4, "failed", 60, None),
    ],
    "http_failure_triage": [
        (1, None, "api.example", None, "network"),
        (2, 502, None, None, "intermediary"),
        (3, 500, "b.example", "r1", "service"),
        (4, 404, None, None, "service"),
    ],
    "run_key": [
        (1, "04-03-2026", "hw-spark-worker-20260304t235500", 2),
        (2, "04-03-2026", "hw-spark-worker-20260304t235500", 2),
        (3, None, None, None),
    ],
    "task_timeout_audit": [("create", MARCH_2, 4, 1, 1, 1, 60, 300)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(result, name):
    assert collect_sorted_rows(result(name)) == EXPECTED[name]


def test_freshness_excludes_rows_not_yet_ingested(result):
    predicate = "source_name = 'orders' AND as_of BETWEEN '2026-02-26' AND '2026-03-04'"
    rows = collect_sorted_rows(
        result("check_freshness").filter(predicate), "as_of", "lag_days", "passed"
    )
    assert [lag for _, lag, _ in rows] == [None, 0, 1, 2, 1, 2, 3]
    assert [passed for _, _, passed in rows] == [False, *[True] * 5, False]
