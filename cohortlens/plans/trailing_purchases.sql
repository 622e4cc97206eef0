WITH a AS (
  SELECT customer_unique_id,
         CAST(floor((epoch_us(TIMESTAMP '2017-06-01 00:00:00') - epoch_us(purchase_time)) / 86400000000.0) AS INTEGER) AS age
  FROM {{order_summary_build}} s)
SELECT customer_unique_id,
       CAST(count(*) FILTER (WHERE age <= 365) AS BIGINT) AS n_orders_365d,
       CAST(count(*) FILTER (WHERE age <= 90) AS BIGINT) AS n_orders_90d,
       CAST(count(*) FILTER (WHERE age <= 30) AS BIGINT) AS n_orders_30d,
       CAST(min(age) AS INTEGER) AS min_age_days
FROM a GROUP BY customer_unique_id
