"""DuckDB reference SQL for the ingestion queries. The tests compare query results against it."""

from martflow.functions.spec_sql import (
    cleaned,
    code,
    json_kind,
    json_object,
    json_string,
    launch_day,
)
from martflow.sources.spec_sql import (
    CURRENT_CUSTOMERS,
    CURRENT_ORDERS,
    CURRENT_PRODUCTS,
    DISTINCT_PAYMENTS,
    union_all_sql,
)

_AMOUNT = r"'-?[0-9]{1,10}(\.[0-9]{1,2})?'"
_CSV_RECORD = "'^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5) + "$'"
_BATCH = """CASE WHEN ingested_at < '2026-02-01' THEN 1 WHEN ingested_at < '2026-03-01' THEN 2
    ELSE 3 END"""

TRANSFORM_CUSTOMERS = f"""
SELECT customer_id, {cleaned("customer_name")} AS customer_name, lower({cleaned("email")}) AS email,
    {code("segment")} AS segment, coalesce(is_deleted, false) AS is_deleted
FROM {CURRENT_CUSTOMERS}"""

TRANSFORM_ORDERS = f"""
SELECT order_id, customer_id, {code("order_status")} AS order_status,
    {code("sales_channel")} AS sales_channel, total, ordered_at::DATE AS order_date
FROM {CURRENT_ORDERS}"""

TRANSFORM_PAYMENTS = f"""
SELECT payment_id, order_id, product_id, amount, {code("pay_method")} AS pay_method,
    paid_at::DATE AS paid_date, amount < 0 AS is_refund
FROM {DISTINCT_PAYMENTS}"""

TRANSFORM_PRODUCTS = f"""
SELECT product_id, {cleaned("product_name")} AS product_name, {code("category")} AS category,
    CASE WHEN regexp_full_match({cleaned("price_text")}, '-?[0-9]+([.,][0-9]+)?')
        THEN TRY_CAST(replace(price_text, ',', '.') AS DECIMAL(12, 2)) END AS price,
    {cleaned("price_text")} IS NOT NULL AND price IS NULL AS bad_price
FROM {CURRENT_PRODUCTS}"""

EXTRACT_SOURCES = union_all_sql(
    f"""SELECT '{name}s' AS source_name, ingested_at::DATE AS ingest_date, count(*) AS n_rows,
        count(DISTINCT {name}_id) AS n_ids, max(ingested_at) AS last_ingested_at
    FROM raw_{name}s GROUP BY ingest_date"""
    for name in ("customer", "order", "payment", "product")
)

ORDER_FEED_INGEST = f"""
WITH lines AS (
    SELECT line_id, {json_object("line_text")} AS doc FROM landed_lines WHERE feed_name = 'orders'),
typed AS (
    SELECT line_id,
        CASE WHEN json_type(doc, '$.order_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'order_id' AS BIGINT) END AS order_id,
        CASE WHEN json_type(doc, '$.customer_id') LIKE '%BIGINT'
            THEN TRY_CAST(doc ->> 'customer_id' AS BIGINT) END AS customer_id,
        CASE WHEN regexp_full_match({json_string("doc", "$.total")}, {_AMOUNT})
            THEN TRY_CAST(doc ->> 'total' AS DECIMAL(12, 2)) END AS total,
        {launch_day(json_string("doc", "$.order_date"))} AS order_date,
        CASE WHEN doc IS NULL THEN 'malformed'
            WHEN order_id IS NULL
                OR (customer_id IS NULL AND json_type(doc, '$.customer_id') <> 'NULL') THEN 'bad_id'
            WHEN total IS NULL THEN 'bad_total'
            WHEN order_date IS NULL THEN 'bad_date'
            ELSE 'accepted' END AS verdict
    FROM lines)
SELECT t.line_id, t.verdict, a.order_id, a.customer_id, a.total, a.order_date
FROM typed t LEFT JOIN typed a ON a.line_id = t.line_id AND a.verdict = 'accepted'"""

PAYMENT_FEED_INGEST = f"""
WITH lines AS (
    SELECT line_id, line_text, regexp_matches(line_text, {_CSV_RECORD}) AS is_record,
        regexp_extract(line_text, {_CSV_RECORD}, ['a', 'b', 'c', 'd', 'e']) AS r
    FROM landed_lines WHERE feed_name = 'payments'),
fields AS (
    SELECT *, [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
        FOR x IN [r.a, r.b, r.c, r.d, r.e]] AS f
    FROM lines),
typed AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS payment_id, TRY_CAST(f[2] AS BIGINT) AS order_id,
        TRY_CAST(f[3] AS DECIMAL(12, 2)) AS amount, {launch_day("f[4]")} AS paid_date,
        nullif(f[5], '') AS memo,
        CASE WHEN line_text = 'payment_id,order_id,amount,paid_date,memo' THEN 'header'
            WHEN NOT is_record THEN 'malformed'
            WHEN NOT regexp_full_match(f[1], '[0-9]{{1,18}}')
                OR NOT regexp_full_match(f[2], '[0-9]{{1,18}}') THEN 'bad_id'
            WHEN NOT regexp_full_match(f[3], {_AMOUNT}) THEN 'bad_amount'
            WHEN paid_date IS NULL THEN 'bad_date' END AS problem
    FROM fields),
judged AS (
    SELECT *, coalesce(problem,
        CASE WHEN row_number() OVER (PARTITION BY problem, payment_id ORDER BY line_id) = 1
            THEN 'accepted' ELSE 'duplicate' END) AS verdict
    FROM typed)
SELECT j.line_id, j.verdict, a.payment_id, a.order_id, a.amount, a.paid_date, a.memo
FROM judged j LEFT JOIN judged a ON a.line_id = j.line_id AND a.verdict = 'accepted'"""

FEED_SCHEMA_DRIFT = f"""
WITH members AS (
    SELECT file_name, ingested_at, m.key AS member_name, {json_kind("m.value")} AS json_type
    FROM landed_lines, json_each({json_object("line_text")}) m
    WHERE feed_name = 'orders'
    QUALIFY row_number() OVER (PARTITION BY line_id, m.key ORDER BY m.id DESC) = 1)
SELECT member_name, json_type, count(*) AS n_lines, count(DISTINCT file_name) AS n_files,
    min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
    (member_name IN ('order_id', 'customer_id') AND json_type = 'number')
        OR (member_name IN ('status', 'total', 'order_date') AND json_type = 'string')
        AS is_declared
FROM members GROUP BY member_name, json_type"""

ORDERS_UPSERT = f"""
SELECT order_id, revision, customer_id, order_status, total, ordered_at, first_batch,
    {_BATCH} AS last_batch
FROM {CURRENT_ORDERS}
JOIN (SELECT order_id, min({_BATCH}) AS first_batch FROM raw_orders GROUP BY 1) USING (order_id)"""

CUSTOMERS_MERGE = f"""
SELECT customer_id, revision, customer_name, email, segment
FROM {CURRENT_CUSTOMERS} WHERE is_deleted IS NOT TRUE"""
