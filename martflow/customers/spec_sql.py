"""DuckDB statements of what the customer queries return. The tests hold the queries to them."""

from martflow.functions.spec_sql import cleaned, code, code_or_unknown, money
from martflow.sources.spec_sql import (
    CURRENT_CUSTOMERS,
    CURRENT_ORDERS,
    CURRENT_PRODUCTS,
    DISTINCT_PAYMENTS,
)

CUSTOMER_HISTORY = f"""
WITH states AS (
    SELECT DISTINCT customer_id, revision, {code("segment")} AS segment,
        coalesce(is_deleted, false) AS is_deleted, updated_at
    FROM raw_customers),
starts AS (
    SELECT customer_id, revision AS first_revision, segment, is_deleted,
        max(updated_at) OVER w AS valid_from
    FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY revision)
    QUALIFY lag(segment) OVER w IS DISTINCT FROM segment
        OR lag(is_deleted) OVER w IS DISTINCT FROM is_deleted)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY first_revision) AS valid_to
FROM starts"""

ORDERS_SEGMENT_AS_OF = f"""
SELECT order_id, max(c.revision) FILTER (c.updated_at <= ordered_at) AS customer_revision,
    {code_or_unknown("arg_max_null(segment, c.revision) FILTER (c.updated_at <= ordered_at)")}
        AS segment_then,
    {code_or_unknown("arg_max_null(segment, c.revision)")} AS segment_now
FROM {CURRENT_ORDERS} LEFT JOIN raw_customers c USING (customer_id) GROUP BY order_id"""

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE live AS (
    SELECT customer_id, lower({cleaned("email")}) AS email,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM {CURRENT_CUSTOMERS} WHERE is_deleted IS NOT TRUE),
stars AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY email) AS b
    FROM live WHERE email IS NOT NULL
    UNION SELECT customer_id, min(customer_id) OVER (PARTITION BY digits)
    FROM live WHERE digits <> '' AND digits NOT LIKE '%0000000'),
links AS (SELECT a, b FROM stars UNION SELECT b, a FROM stars),
reach AS (
    SELECT customer_id, customer_id AS origin FROM live
    WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION SELECT b, origin FROM reach JOIN links ON a = customer_id WHERE b > origin)
SELECT customer_id, min(origin) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reach GROUP BY customer_id"""

CUSTOMER_SUMMARY = f"""
WITH paid AS (
    SELECT customer_id, amount, {code("category")} AS category
    FROM {DISTINCT_PAYMENTS} JOIN {CURRENT_ORDERS} USING (order_id)
    LEFT JOIN {CURRENT_PRODUCTS} USING (product_id))
SELECT c.customer_id, count(order_id) AS n_orders, max(ordered_at)::DATE AS last_order_date,
    {money("sum(total)")} AS order_total,
    (SELECT {money("sum(amount)")} FROM paid WHERE customer_id = c.customer_id) AS paid_total,
    (SELECT category FROM paid WHERE customer_id = c.customer_id AND category IS NOT NULL
        GROUP BY category ORDER BY count(*) DESC, category LIMIT 1) AS top_category
FROM {CURRENT_CUSTOMERS} c LEFT JOIN {CURRENT_ORDERS} o ON o.customer_id = c.customer_id
WHERE is_deleted IS NOT TRUE GROUP BY c.customer_id"""

COHORT_RETENTION = f"""
WITH weeks AS (
    SELECT customer_id, date_trunc('week', ordered_at)::DATE AS week,
        min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM {CURRENT_ORDERS}
    WHERE customer_id IS NOT NULL AND ordered_at::DATE BETWEEN '2026-01-01' AND '2026-03-31')
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
    count(DISTINCT customer_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM weeks JOIN (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY 1
) USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size"""

CONCAT_STRINGS = f"""
SELECT customer_id, customer_name || ' ' || segment AS message FROM {CURRENT_CUSTOMERS}"""

PYTHON_UDF_CONCAT = CONCAT_STRINGS

UDF_FALLBACK = f"""
SELECT 'healthy' AS scenario, *, 'python-udf-on-executor' AS path_used FROM ({CONCAT_STRINGS})
UNION ALL SELECT 'broken', *, 'jvm-concat-on-executor' FROM ({CONCAT_STRINGS})"""
