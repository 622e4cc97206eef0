WITH o AS (SELECT DISTINCT order_id FROM purchases),
ik AS (
  SELECT order_id, order_item_id, min(price) AS price,
         coalesce(min(freight_value), 0) AS freight
  FROM purchase_items GROUP BY order_id, order_item_id),
it AS (SELECT order_id, sum(price) + sum(freight) AS total_price FROM ik GROUP BY order_id),
pk AS (
  SELECT order_id, payment_sequential, min(payment_value) AS v
  FROM purchase_payments GROUP BY order_id, payment_sequential),
pt AS (SELECT order_id, sum(v) AS total_payment FROM pk GROUP BY order_id),
r AS (
  SELECT o.order_id,
         CAST(coalesce(it.total_price, 0) AS DECIMAL(18,2)) AS total_price,
         CAST(coalesce(pt.total_payment, 0) AS DECIMAL(18,2)) AS total_payment
  FROM o LEFT JOIN it ON o.order_id = it.order_id
         LEFT JOIN pt ON o.order_id = pt.order_id)
SELECT order_id, total_price, total_payment,
       abs(total_price - total_payment) <= 0.05 AS payment_matches,
       total_price <> 0 AND NOT (abs(total_price - total_payment) <= 0.05) AS payment_mismatch
FROM r
