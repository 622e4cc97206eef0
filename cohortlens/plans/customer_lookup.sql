WITH top AS (
  SELECT customer_unique_id FROM {{order_summary_build}} s
  WHERE customer_unique_id IS NOT NULL
  GROUP BY customer_unique_id
  ORDER BY count(DISTINCT order_id) DESC, customer_unique_id LIMIT 1)
SELECT order_id, customer_unique_id, order_status, purchase_time, order_cost
FROM {{order_summary_build}} s2
WHERE customer_unique_id = (SELECT customer_unique_id FROM top)
