-- The current orders that customers of one segment placed on one launch date.
WITH orders AS (
  SELECT order_id, max_by(customer_id, revision) AS customer_id, max_by(total, revision) AS total
  FROM raw_orders
  GROUP BY order_id
  HAVING CAST(max_by(ordered_at, revision) AS DATE) = to_date({{launch_date}}, 'dd-MM-yyyy')
),
-- A customer's orders are spread over 256 lanes, so that no task gets all of a guest account's.
laned AS (
  SELECT *, pmod(xxhash64(order_id), 256) AS lane FROM orders
),
members AS (
  SELECT customer_id FROM raw_customers
  GROUP BY customer_id
  HAVING upper(trim(max_by(segment, revision))) = {{segment}}
),
member_lanes AS (
  SELECT customer_id, lane
  FROM (SELECT DISTINCT customer_id, lane FROM laned) JOIN members USING (customer_id)
)
SELECT order_id, {{launch_date}} AS launch_date, {{segment}} AS segment, customer_id, total
FROM laned JOIN member_lanes USING (customer_id, lane)
