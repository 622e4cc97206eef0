WITH rv AS (
  SELECT order_id, min(review_score) AS mn, avg(review_score) AS mean, max(review_score) AS mx
  FROM (SELECT DISTINCT * FROM purchase_reviews) GROUP BY order_id)
SELECT s.order_id, s.customer_unique_id, s.order_status, s.purchase_time, s.order_cost,
       s.order_cost_minus_payment, s.n_items,
       CAST(rv.mn AS INTEGER) AS review_score_min, CAST(rv.mean AS DOUBLE) AS review_score_mean,
       CAST(rv.mx AS INTEGER) AS review_score_max, s.payment_installments
FROM {{order_summary_build}} s LEFT JOIN rv ON s.order_id = rv.order_id
