-- The rows of the orders mart for one launch date.
WITH orders AS (
  SELECT
    order_id,
    max_by(customer_id, revision) AS customer_id,
    max_by(total, revision) AS total,
    CAST(max_by(ordered_at, revision) AS DATE) AS order_date
  FROM raw_orders
  GROUP BY order_id
),
payments AS (
  SELECT order_id, sum(amount) AS paid
  FROM (SELECT DISTINCT payment_id, order_id, amount FROM raw_payments)
  GROUP BY order_id
),
-- One row per customer, so that a guest account's orders never meet in the join below.
per_customer AS (
  SELECT order_date, customer_id, count(*) AS n, sum(total) AS total, sum(paid) AS paid
  FROM orders LEFT JOIN payments USING (order_id)
  WHERE order_date = to_date({{launch_date}}, 'dd-MM-yyyy')
  GROUP BY order_date, customer_id
),
customers AS (
  SELECT customer_id, upper(nullif(trim(max_by(segment, revision)), '')) AS known_segment
  FROM raw_customers
  GROUP BY customer_id
)
SELECT
  order_date,
  coalesce(known_segment, 'UNKNOWN') AS segment,
  sum(n) AS n_orders,
  count(customer_id) AS n_customers,
  CAST(coalesce(sum(total), 0) AS DECIMAL(22, 2)) AS order_total,
  CAST(coalesce(sum(paid), 0) AS DECIMAL(22, 2)) AS paid_total
FROM per_customer LEFT JOIN customers USING (customer_id)
GROUP BY ALL
