"""DuckDB reference SQL used by the tests to verify the data quality queries."""

from martflow.functions.spec_sql import cleaned, money, percentile, seconds
from martflow.sources.spec_sql import (
    CURRENT_CUSTOMERS,
    CURRENT_ORDERS,
    CURRENT_PRODUCTS,
    DISTINCT_PAYMENTS,
    days,
    union_all_sql,
)

VALIDATE_INPUTS = union_all_sql(
    f"""WITH found AS (
        SELECT kind, column_type FROM (VALUES {", ".join(map(str, expected.items()))}) e(name, kind)
        LEFT JOIN (DESCRIBE raw_{source}) ON column_name = name)
    SELECT '{source}' AS source_name, rule_name, observed, observed = 0 AS passed FROM (
        SELECT 'missing_columns', count(*) FROM found WHERE column_type IS NULL
        UNION ALL SELECT 'wrong_types', count(*) FROM found WHERE column_type <> kind
        UNION ALL SELECT 'empty', (count(*) = 0)::BIGINT FROM raw_{source}
        UNION ALL SELECT 'null_values', (SELECT count(*) FROM raw_{source}) - count(*)
        FROM raw_{source} WHERE COLUMNS('^({"|".join(expected)})$') IS NOT NULL
    ) r(rule_name, observed)"""
    for source, expected in {
        "customers": {"customer_id": "BIGINT", "segment": "VARCHAR"},
        "orders": {"order_id": "BIGINT", "revision": "INTEGER"},
        "payments": {
            "payment_id": "BIGINT",
            "amount": "DECIMAL(12,2)",
            "currency": "VARCHAR",
        },
        "products": {"product_id": "BIGINT", "price_text": "DECIMAL(12,2)"},
    }.items()
)

CHECK_COMPLETENESS = union_all_sql(
    f"""SELECT '{source}' AS source_name, '{column}' AS column_name, count(*) AS n_rows,
        count(*) - count({cleaned(f"{column}::VARCHAR")}) AS observed, observed = 0 AS passed
    FROM {relation}"""
    for source, relation, columns in (
        (
            "customers",
            f"{CURRENT_CUSTOMERS} WHERE is_deleted IS NOT TRUE",
            "customer_name segment",
        ),
        ("orders", CURRENT_ORDERS, "customer_id order_status total ordered_at"),
        ("payments", DISTINCT_PAYMENTS, "order_id product_id amount paid_at"),
        ("products", CURRENT_PRODUCTS, "product_name category price_text"),
    )
    for column in columns.split()
)

CHECK_FRESHNESS = union_all_sql(
    f"""SELECT '{source}' AS source_name, day AS as_of, max(business_date) AS latest_date,
        (day - max(business_date))::INT AS lag_days, coalesce(lag_days <= 2, false) AS passed
    FROM {days("2026-01-01", "2026-04-30")}
    LEFT JOIN (
        SELECT DISTINCT {column}::DATE AS business_date, ingested_at::DATE AS arrival
        FROM raw_{source}
    ) ON business_date <= day AND arrival <= day
    GROUP BY day"""
    for source, column in (
        ("customers", "updated_at"),
        ("orders", "ordered_at"),
        ("payments", "paid_at"),
        ("products", "updated_at"),
    )
)

_DUPLICATE_KEYS = union_all_sql(
    f"""SELECT '{source}' AS source_name, 'duplicate_key' AS rule_name, count(*) AS n_checked,
        count(*) - count(DISTINCT ({key})) AS observed
    FROM raw_{source}"""
    for source, key in (
        ("customers", "customer_id, revision"),
        ("orders", "order_id, revision"),
        ("payments", "payment_id"),
        ("products", "product_id, revision"),
    )
)
_ORPHANS = union_all_sql(
    f"""SELECT '{source}', 'unknown_{parent}', count(*),
        count(*) FILTER ({parent}_id NOT IN (SELECT {parent}_id FROM raw_{parent}s))
    FROM {relation} WHERE {parent}_id IS NOT NULL"""
    for source, relation, parent in (
        ("orders", CURRENT_ORDERS, "customer"),
        ("payments", DISTINCT_PAYMENTS, "order"),
        ("payments", DISTINCT_PAYMENTS, "product"),
    )
)
CHECK_CONSISTENCY = f"""
SELECT *, observed = 0 AS passed FROM ({_DUPLICATE_KEYS} UNION ALL {_ORPHANS})"""

ORDER_QUARANTINE = f"""
SELECT order_id, revision, reasons IS NOT NULL AS is_quarantined, reasons FROM (
    SELECT order_id, revision, nullif(concat_ws(',',
        CASE WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN customer_id NOT IN (SELECT customer_id FROM raw_customers)
            THEN 'unknown_customer' END,
        CASE WHEN total IS NULL THEN 'missing_total' WHEN total < 0 THEN 'negative_total' END,
        CASE WHEN ordered_at IS NULL THEN 'missing_date'
            WHEN ordered_at >= '2026-04-01' THEN 'future_date' END), '') AS reasons
    FROM {CURRENT_ORDERS})"""

ORDER_PAYMENT_RECONCILIATION = f"""
SELECT order_id, total, count(payment_id) AS n_payments, {money("sum(amount)")} AS paid_total,
    CAST(total - paid_total AS DECIMAL(22, 2)) AS balance,
    CASE WHEN revision IS NULL THEN 'unknown_order' WHEN total IS NULL THEN 'no_total'
        WHEN balance = 0 THEN 'settled' WHEN n_payments = 0 THEN 'unpaid'
        WHEN balance > 0 THEN 'underpaid' ELSE 'overpaid' END AS verdict
FROM (FROM {CURRENT_ORDERS} FULL JOIN {DISTINCT_PAYMENTS} USING (order_id))
WHERE order_id IS NOT NULL GROUP BY order_id, revision, total"""

DUPLICATE_CHARGES = f"""
SELECT payment_id, order_id, amount, lag(payment_id) OVER w AS previous_payment_id,
    {seconds("lag(paid_at) OVER w", "paid_at")} AS gap_seconds
FROM {DISTINCT_PAYMENTS}
WHERE amount > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL AND paid_at IS NOT NULL
WINDOW w AS (PARTITION BY order_id, product_id, amount ORDER BY paid_at, payment_id)
QUALIFY gap_seconds <= 300"""

SOURCE_PROFILE = union_all_sql(
    f"""WITH counts AS (
        SELECT column_name, value, count(*) AS n
        FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_{source})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))) GROUP BY 1, 2)
    SELECT '{source}' AS source_name, column_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
        coalesce(max(n) FILTER (value IS NULL), 0) AS n_null, count(value) AS n_distinct,
        coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
        (max(length(value)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
    FROM (DESCRIBE raw_{source}) LEFT JOIN counts USING (column_name) GROUP BY column_name"""
    for source in ("customers", "orders", "payments", "products")
)

LATE_ARRIVAL_REPORT = union_all_sql(
    f"""SELECT '{source}' AS source_name, ingested_at::DATE AS ingest_date, count(*) AS n_rows,
        count(*) FILTER (delay > 300) AS n_late,
        count(*) FILTER (ingested_at::DATE > {column}::DATE) AS n_after_day,
        {percentile("delay", 95)} AS p95_lag_seconds, max(delay) AS max_lag_seconds
    FROM (SELECT DISTINCT *, {seconds(column, "ingested_at")} AS delay FROM raw_{source})
    WHERE delay IS NOT NULL GROUP BY ingest_date"""
    for source, column in (
        ("customers", "updated_at"),
        ("orders", "updated_at"),
        ("payments", "paid_at"),
        ("products", "updated_at"),
    )
)

REVISION_GAPS = union_all_sql(
    f"""SELECT '{entity}s' AS source_name, {entity}_id AS record_id,
        lag(revision, 1, 0) OVER (PARTITION BY {entity}_id ORDER BY revision) + 1 AS first_missing,
        revision - 1 AS last_missing,
        min(ingested_at) OVER (PARTITION BY {entity}_id ORDER BY revision DESC) AS noticed_at
    FROM (SELECT DISTINCT * FROM raw_{entity}s WHERE revision >= 1)
    QUALIFY first_missing <= last_missing"""
    for entity in ("customer", "order", "product")
)

DAILY_VOLUME_ANOMALIES = f"""
WITH counts AS (
    SELECT day, count(order_id) AS n FROM {days("2026-01-01", "2026-03-31")}
    LEFT JOIN {CURRENT_ORDERS} ON ordered_at::DATE = day GROUP BY day)
SELECT c.day AS order_date, c.n AS n_orders, median(e.n) AS baseline,
    CASE WHEN c.n < baseline / 2 THEN 'low' WHEN c.n > 2 * baseline THEN 'high' ELSE 'normal' END
        AS verdict
FROM counts c JOIN counts e ON c.day - e.day IN (7, 14, 21, 28)
WHERE c.day >= '2026-01-29' GROUP BY c.day, c.n"""
