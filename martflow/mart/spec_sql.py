"""DuckDB reference SQL that the tests use to verify the mart queries' results."""

from martflow.functions.spec_sql import code_or_unknown, money
from martflow.sources.spec_sql import (
    CURRENT_ORDERS,
    CURRENT_PRODUCTS,
    DISTINCT_PAYMENTS,
    days,
    latest_revision_sql,
)


def _dated_orders_sql(ingest_filter: str = "true") -> str:
    return f"""(
    SELECT order_id, customer_id, total, ordered_at::DATE AS order_date,
        {code_or_unknown("segment")} AS segment
    FROM {latest_revision_sql("raw_orders", "order_id", ingest_filter)}
    LEFT JOIN {latest_revision_sql("raw_customers", "customer_id", ingest_filter)} USING (customer_id)
    WHERE ordered_at IS NOT NULL)"""


def _mart_sql(cutoff: str = "infinity") -> str:
    ingest_filter = f"ingested_at < TIMESTAMP '{cutoff}'"
    return f"""
    SELECT order_date, segment, count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
        {money("sum(total)")} AS order_total, {money("sum(paid)")} AS paid_total
    FROM {_dated_orders_sql(ingest_filter)}
    LEFT JOIN (
        SELECT order_id, sum(amount) AS paid FROM {DISTINCT_PAYMENTS} WHERE {ingest_filter} GROUP BY 1
    ) USING (order_id)
    GROUP BY order_date, segment"""


def _category_revenue_sql(cutoff: str = "infinity") -> str:
    ingest_filter = f"ingested_at < TIMESTAMP '{cutoff}'"
    return f"""
    SELECT paid_at::DATE AS paid_date, {code_or_unknown("category")} AS category,
        count(*) AS n_payments, count(DISTINCT order_id) AS n_orders,
        {money("sum(amount) FILTER (amount > 0)")} AS gross_total,
        {money("-sum(amount) FILTER (amount < 0)")} AS refund_total,
        {money("sum(amount)")} AS net_total
    FROM (FROM {DISTINCT_PAYMENTS} WHERE {ingest_filter} AND paid_at IS NOT NULL)
    LEFT JOIN {latest_revision_sql("raw_products", "product_id", ingest_filter)} USING (product_id)
    GROUP BY 1, 2"""


def _reload_sql(stored_sql: str, current_sql: str, partition_filter: str) -> str:
    return f"FROM ({stored_sql}) WHERE NOT ({partition_filter}) UNION ALL FROM ({current_sql}) WHERE {partition_filter}"


AGGREGATE_METRICS = _mart_sql()

MART_PARTITION_RELOAD = _reload_sql(
    _mart_sql("2026-03-04 12:00:00"), _mart_sql(), "order_date = '2026-03-04'"
)

MART_BACKFILL = _reload_sql(
    _mart_sql("2026-02-15"),
    _mart_sql(),
    "order_date BETWEEN '2026-02-01' AND '2026-02-28'",
)

MART_LATE_DATA_REFRESH = f"""
WITH earlier AS ({_mart_sql("2026-03-31")}), later AS ({_mart_sql()}),
changes AS ((FROM earlier EXCEPT FROM later) UNION ALL (FROM later EXCEPT FROM earlier))
SELECT *, order_date IN (SELECT order_date FROM changes) AS day_changed FROM later"""

PUBLISH_DATASET = f"""
WITH offers AS (
    SELECT *, 1 AS version_no, DATE '2026-01-31' AS as_of FROM ({_mart_sql("2026-02-01")})
    UNION ALL SELECT *, 2, DATE '2026-02-28' FROM ({_mart_sql("2026-03-01")})
    UNION ALL SELECT *, 3, DATE '2026-03-31' FROM ({_mart_sql("2026-03-15")}))
SELECT * EXCLUDE (as_of) FROM offers
WHERE version_no = (SELECT max(version_no) FROM offers WHERE as_of - order_date BETWEEN 0 AND 2)"""

MART_VERSION_DIFF = f"""
SELECT order_date, segment,
    CASE WHEN o.n_orders IS NULL THEN 'added' WHEN n.n_orders IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    coalesce(n.n_orders, 0) - coalesce(o.n_orders, 0) AS orders_delta,
    coalesce(n.n_customers, 0) - coalesce(o.n_customers, 0) AS customers_delta,
    {money("coalesce(n.order_total, 0) - coalesce(o.order_total, 0)")} AS order_total_delta,
    {money("coalesce(n.paid_total, 0) - coalesce(o.paid_total, 0)")} AS paid_total_delta
FROM ({_mart_sql("2026-03-15")}) o FULL JOIN ({_mart_sql()}) n USING (order_date, segment)
WHERE orders_delta <> 0 OR customers_delta <> 0 OR order_total_delta <> 0
    OR paid_total_delta <> 0"""

MART_ROLLUP = f"""
SELECT coalesce(month, 'all') AS order_month, coalesce(o.segment, 'all') AS segment,
    count(*) AS n_orders, count(DISTINCT customer_id) AS n_customers,
    {money("sum(total)")} AS order_total
FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM {_dated_orders_sql()}) o
GROUP BY CUBE (month, o.segment) HAVING count(*) > 0"""

MART_TRAILING_WEEK = f"""
SELECT day AS report_date, segment, count(*) FILTER (order_date = day) AS n_orders,
    count(*) FILTER (day - order_date BETWEEN 0 AND 6) AS week_orders,
    count(DISTINCT customer_id) FILTER (day - order_date BETWEEN 0 AND 6) AS week_customers,
    {money("sum(total) FILTER (day - order_date BETWEEN 0 AND 6)")} AS week_total
FROM {_dated_orders_sql()}, {days("2026-01-01", "2026-03-31")}
GROUP BY day, segment"""

PARTITION_PREVIEW = f"""
SELECT ordered_at::DATE AS order_date,
    CAST(row_number() OVER (PARTITION BY ordered_at::DATE ORDER BY order_id) AS INT) AS row_no,
    count(*) OVER (PARTITION BY ordered_at::DATE) AS day_orders, order_id, total, note
FROM {CURRENT_ORDERS} WHERE ordered_at IS NOT NULL QUALIFY row_no <= 100"""

CATEGORY_DAILY_REVENUE = _category_revenue_sql()

CATEGORY_DAY_RELOAD = _reload_sql(
    _category_revenue_sql("2026-03-04 12:00:00"),
    _category_revenue_sql(),
    "paid_date = '2026-03-04'",
)

TOP_PRODUCTS = f"""
WITH monthly AS (
    SELECT date_trunc('month', paid_at)::DATE AS paid_month,
        {code_or_unknown("category")} AS category, product_id, count(*) AS n_payments,
        {money("sum(amount)")} AS net_total
    FROM {DISTINCT_PAYMENTS} LEFT JOIN {CURRENT_PRODUCTS} USING (product_id)
    WHERE paid_at IS NOT NULL AND product_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2, 3)
SELECT paid_month, category,
    CAST(row_number() OVER (PARTITION BY paid_month, category ORDER BY net_total DESC, product_id)
        AS INT) AS place,
    product_id, n_payments, net_total
FROM monthly QUALIFY place <= 10"""
