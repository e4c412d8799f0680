-- The oldest hundred entries of a catalog listing that have exactly this table name.
SELECT
  entry_id, catalog_name, schema_name, table_name,
  array_size(column_defs) AS n_columns,
  refreshed_at
FROM IDENTIFIER({{listing}})
WHERE environment = {{environment}} AND table_name = {{tableName}}
ORDER BY entry_id
LIMIT 100
