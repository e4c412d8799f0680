-- The current orders that were placed on one launch date.
SELECT order_id, max_by(total, revision) AS total
FROM raw_orders
GROUP BY order_id
HAVING CAST(max_by(ordered_at, revision) AS DATE) = to_date({{launch_date}}, 'dd-MM-yyyy')
