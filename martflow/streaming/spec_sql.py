"""DuckDB reference queries that the tests use to verify the streaming jobs' final results."""

from martflow.calls.spec_sql import DECODED_CALLS
from martflow.functions.spec_sql import code_or_unknown, json_object, money, seconds
from martflow.mart.spec_sql import AGGREGATE_METRICS
from martflow.runs.spec_sql import DECIDED_JOBS
from martflow.sources.spec_sql import DISTINCT_PAYMENTS

INCREMENTAL_MART_REFRESH = AGGREGATE_METRICS

STREAM_FEED_INGEST = f"""
SELECT file_name, count(*) AS n_lines, count(doc) AS n_loaded,
    count(*) - count(doc) AS n_quarantined, min(line_id) FILTER (doc IS NULL) AS first_bad_line_id,
    max(ingested_at) AS landed_at
FROM (SELECT *, {json_object("line_text")} AS doc FROM landed_lines WHERE feed_name = 'orders')
GROUP BY file_name"""

STREAM_PAYMENT_TOTALS = f"""
SELECT date_trunc('hour', paid_at) AS window_start, {code_or_unknown("pay_method")} AS pay_method,
    count(*) AS n_payments, count(*) FILTER (amount < 0) AS n_refunds,
    {money("sum(amount)")} AS net_total
FROM {DISTINCT_PAYMENTS} WHERE paid_at IS NOT NULL GROUP BY 1, 2"""

STREAM_ORDER_PAYMENT_MATCH = f"""
SELECT DISTINCT payment_id, order_id, customer_id, amount,
    {seconds("ordered_at", "paid_at")} AS wait_seconds
FROM raw_payments JOIN raw_orders USING (order_id)
WHERE revision = 1 AND paid_at BETWEEN ordered_at AND ordered_at + INTERVAL 7 DAY"""

STREAM_QUALITY_MONITOR = f"""
SELECT date_trunc('hour', ingested_at) AS window_start, count(*) AS n_rows,
    count(*) FILTER (customer_id IS NULL OR total IS NULL OR ordered_at IS NULL) AS n_incomplete,
    count(*) FILTER ({seconds("updated_at", "ingested_at")} > 300) AS n_late,
    count(customer_id) FILTER (NOT is_known) AS n_orphans,
    20 * greatest(n_incomplete, n_late, n_orphans) <= n_rows AS passed
FROM (SELECT *, customer_id IN (SELECT customer_id FROM raw_customers) AS is_known FROM raw_orders)
GROUP BY 1"""

STREAM_CALL_HEALTH = f"""
SELECT environment, window_start, count(*) AS n_calls, count(*) FILTER (failed) AS n_failed,
    n_failed >= 2 AND 2 * n_failed > n_calls AS is_alert
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, started_at) - to_minutes(unnest([0, 5, 10]))
        AS window_start
    FROM {DECODED_CALLS} WHERE environment IN ('prod', 'preprod'))
GROUP BY 1, 2"""

STREAM_OUTAGE_EPISODES = f"""
WITH failures AS (
    SELECT *, {seconds("lag(started_at) OVER w", "started_at")} > 600 AS follows_gap
    FROM {DECODED_CALLS} WHERE environment IN ('prod', 'preprod') AND NOT answered
    WINDOW w AS (PARTITION BY org_id, environment ORDER BY started_at))
SELECT org_id, environment, min(started_at) AS first_failure_at, max(started_at) AS last_failure_at,
    count(*) AS n_failures, count(*) - count(http_code) AS n_network
FROM (
    SELECT *, count(*) FILTER (follows_gap)
        OVER (PARTITION BY org_id, environment ORDER BY started_at) AS episode
    FROM failures)
GROUP BY org_id, environment, episode"""

STREAM_RELOAD_LEDGER = f"""
SELECT org_id, environment, sql_query_id, launch_date,
    last(call_id ORDER BY started_at, call_id) AS last_call_id,
    last(failed ORDER BY started_at, call_id) AS last_failed,
    max(started_at) FILTER (NOT failed) AS last_success_at
FROM {DECODED_CALLS}
WHERE environment IS NOT NULL AND sql_query_id IS NOT NULL AND launch_date IS NOT NULL
GROUP BY 1, 2, 3, 4"""

STREAM_JOB_READINESS = f"""
SELECT job_id,
    coalesce(decision, CASE WHEN last_attempt >= 60 THEN 'timed_out' ELSE 'waiting' END) AS outcome,
    attempt, last_attempt
FROM {DECIDED_JOBS}"""
