WITH p AS (
  SELECT DISTINCT ON (order_id) order_id, order_status, order_purchase_timestamp AS pt,
         order_delivered_customer_date AS dt
  FROM purchases ORDER BY order_id)
SELECT order_id,
       CAST(hour(pt) AS INTEGER) AS hour_of_purchase,
       CAST(isodow(pt) - 1 AS INTEGER) AS weekday_of_purchase,
       CASE WHEN hour(pt) < 6 THEN 'night' WHEN hour(pt) < 11 THEN 'morning'
            WHEN hour(pt) < 14 THEN 'midday' WHEN hour(pt) < 18 THEN 'afternoon'
            ELSE 'evening' END AS day_moment,
       CASE WHEN isodow(pt) - 1 <= 3 THEN 'Monday-Thursday' ELSE 'Friday-Sunday' END AS week_moment,
       CAST(floor((epoch_us(dt) - epoch_us(pt)) / 86400000000.0) AS INTEGER) AS days_between_purchase_and_delivery,
       CASE WHEN order_status = 'delivered' THEN 'delivered' ELSE 'not_delivered' END AS binary_order_status
FROM p
