"""DuckDB reference SQL that the tests use to verify the catalog query results."""

from martflow.calls.spec_sql import DECODED_CALLS
from martflow.sources.spec_sql import CURRENT_ORDERS

_QUALIFIED_NAME = (
    "catalog_name || '.' || schema_name || '.' || table_name AS qualified_name"
)

CATALOG_LOOKUP = """
SELECT entry_id, catalog_name, schema_name, table_name, len(column_defs)::INT AS n_columns,
    refreshed_at
FROM catalog_entries WHERE table_name = 'shops' AND environment = 'preprod'
ORDER BY entry_id LIMIT 100"""

CATALOG_BATCH_LOOKUP = f"""
WITH asked AS (
    SELECT environment, table_name, count(*) AS n_calls FROM {DECODED_CALLS}
    WHERE environment IN ('prod', 'preprod') AND table_name IS NOT NULL GROUP BY 1, 2)
SELECT environment, table_name, n_calls, count(entry_id) AS n_matches,
    count(DISTINCT catalog_name) AS n_catalogs, least(n_matches, 100) AS n_returned,
    n_matches > 100 AS is_truncated
FROM asked LEFT JOIN catalog_entries USING (environment, table_name) GROUP BY 1, 2, 3"""

CATALOG_DRIFT = """
WITH newest AS (
    SELECT *, list_distinct([to_json(c)::VARCHAR FOR c IN coalesce(column_defs, [])
        IF c IS NOT NULL]) AS pairs
    FROM catalog_entries
    QUALIFY entry_id
        = max(entry_id) OVER (PARTITION BY environment, catalog_name, schema_name, table_name)),
compared AS (
    SELECT catalog_name, schema_name, table_name,
        CASE WHEN q.entry_id IS NULL THEN 'prod_only' WHEN p.entry_id IS NULL THEN 'preprod_only'
            ELSE 'columns_differ' END AS drift,
        coalesce(len(list_intersect(p.pairs, q.pairs)), 0) AS n_shared,
        (coalesce(len(p.pairs), 0) - n_shared)::INT AS n_only_prod,
        (coalesce(len(q.pairs), 0) - n_shared)::INT AS n_only_preprod
    FROM (FROM newest WHERE environment = 'prod') p
    FULL JOIN (FROM newest WHERE environment = 'preprod') q
        USING (catalog_name, schema_name, table_name))
SELECT * EXCLUDE (n_shared) FROM compared
WHERE drift <> 'columns_differ' OR n_only_prod + n_only_preprod > 0"""

WHOLE_LISTING = """
SELECT * REPLACE (to_json(column_defs)::VARCHAR AS column_defs) FROM catalog_entries"""

QUALIFIED_NAMES = (
    f"SELECT entry_id, environment, {_QUALIFIED_NAME} FROM catalog_entries"
)

WATCHED_TABLE_ENTRIES = """
SELECT * EXCLUDE (column_defs) FROM catalog_entries WHERE table_name = 'shops'"""

RECENTLY_REFRESHED = f"""
SELECT entry_id, environment, {_QUALIFIED_NAME}, refreshed_at FROM catalog_entries
ORDER BY refreshed_at DESC NULLS LAST, entry_id LIMIT 100"""

WIDEST_TABLE = f"""
SELECT entry_id, {_QUALIFIED_NAME},
    array_to_string([c.column_name FOR c IN column_defs], ', ') AS column_names
FROM catalog_entries ORDER BY len(column_defs) DESC NULLS LAST, entry_id LIMIT 1"""

LIVE_CATALOG_LOOKUP = f"""
SELECT 'marts' AS schema_name, 'orders' AS table_name, 'order_id,total,order_date' AS column_names,
    'order_date' AS partition_column, count(ordered_at) AS n_rows
FROM {CURRENT_ORDERS}
UNION ALL
SELECT 'landing', 'orders', 'order_id,revision,customer_id,order_status,sales_channel,total,'
    || 'ordered_at,note,updated_at,ingested_at', NULL, count(*)
FROM raw_orders
UNION ALL
SELECT 'landing', 'payments',
    'payment_id,order_id,product_id,amount,pay_method,paid_at,ingested_at', NULL, count(*)
FROM raw_payments"""
