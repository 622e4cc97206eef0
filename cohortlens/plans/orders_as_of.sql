SELECT order_id, customer_unique_id, purchase_time, order_cost,
       TIMESTAMP '2017-06-01 00:00:00' AS date,
       CAST(floor((epoch_us(TIMESTAMP '2017-06-01 00:00:00') - epoch_us(purchase_time)) / 86400000000.0) AS INTEGER) AS elapsed_days,
       CASE WHEN hour_of_purchase < 6 THEN 'night' WHEN hour_of_purchase < 11 THEN 'morning'
            WHEN hour_of_purchase < 14 THEN 'midday' WHEN hour_of_purchase < 18 THEN 'afternoon'
            ELSE 'evening' END AS day_moment,
       CASE WHEN weekday_of_purchase <= 3 THEN 'Monday-Thursday' ELSE 'Friday-Sunday' END AS week_moment,
       days_between_purchase_and_delivery AS delay_purchase_delivery
FROM {{order_summary_build}} s
WHERE purchase_time <= TIMESTAMP '2017-05-31 00:00:00'
