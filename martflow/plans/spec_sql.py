"""DuckDB reference SQL defining the expected test results for saved queries and the staged job."""

from martflow.functions.spec_sql import code, money
from martflow.mart.spec_sql import AGGREGATE_METRICS
from martflow.sources.spec_sql import (
    CURRENT_CUSTOMERS,
    CURRENT_ORDERS,
    DISTINCT_PAYMENTS,
)

SAVED_QUERY = f"""
SELECT order_id, launch_date, asked.segment, customer_id, total
FROM {CURRENT_ORDERS} JOIN {CURRENT_CUSTOMERS} c USING (customer_id)
JOIN (
    VALUES ('04-03-2026', 'RETAIL'), ('03-02-2026', 'CAFÉ'), ('04-03-2026', 'x'' OR ''a''=''a')
) asked(launch_date, segment)
    ON launch_date = strftime(ordered_at, '%d-%m-%Y') AND asked.segment = {code("c.segment")}"""

STAGED_MART_PUBLISH = f"""
FROM ({AGGREGATE_METRICS})
WHERE EXISTS (FROM raw_customers) AND EXISTS (FROM raw_payments) AND EXISTS (FROM raw_products)
    AND (SELECT 20 * count(*) FILTER (customer_id IS NULL OR total IS NULL OR ordered_at IS NULL)
            <= count(*)
        AND bool_or(ordered_at::DATE BETWEEN '2026-03-29' AND '2026-03-31')
        FROM {CURRENT_ORDERS})
    AND (SELECT 20 * count(*) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders)
            OR product_id NOT IN (SELECT product_id FROM raw_products)) <= count(*)
        FROM {DISTINCT_PAYMENTS})"""

SAVED_QUERY_TIMEOUT = f"""
SELECT run_no, limit_seconds, status, if(status = 'ok', count(order_id), NULL) AS n_rows,
    if(status = 'ok', {money("sum(total)")}, NULL) AS order_total
FROM (
    VALUES (1, 300, 'ok', DATE '2026-03-04'), (2, 2, 'timed_out', NULL), (3, 300, 'failed', NULL),
        (4, 300, 'ok', DATE '2026-02-03')
) runs(run_no, limit_seconds, status, order_date)
LEFT JOIN {CURRENT_ORDERS} ON order_date = ordered_at::DATE
GROUP BY 1, 2, 3"""

MART_RELOAD_BY_ID = f"""
WITH staged AS (
    SELECT 'orders' AS mart, total AS amount, ordered_at AS moment FROM {CURRENT_ORDERS}
    UNION ALL SELECT 'refunds', amount, paid_at FROM {DISTINCT_PAYMENTS} WHERE amount < 0),
runs AS (
    SELECT sql_query_id, unnest(['03-03-2026', '04-03-2026']) AS launch_date,
        regexp_extract(sql_text, '(?s)marts.mart_(orders|refunds)\\s.*staging.daily_', 1) AS mart
    FROM saved_queries WHERE sql_text LIKE 'INSERT OVERWRITE%')
SELECT sql_query_id, launch_date, if(runs.mart = '', 'failed', 'ok') AS status,
    if(runs.mart = '', NULL, count(moment)) AS n_rows,
    if(runs.mart = '', NULL, {money("sum(amount)")}) AS day_total
FROM runs LEFT JOIN staged ON staged.mart = runs.mart AND launch_date = strftime(moment, '%d-%m-%Y')
GROUP BY sql_query_id, launch_date, runs.mart"""
