-- The first hundred tables of a warehouse's listing that have exactly this name.
SELECT *
FROM IDENTIFIER({{listing}})
WHERE table_name = {{tableName}}
ORDER BY schema_name
LIMIT 100
