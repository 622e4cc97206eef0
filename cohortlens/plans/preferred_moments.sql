SELECT customer_unique_id, preferred_week_moment_to_purchase, preferred_day_moment_to_purchase
FROM {{customer_summary}} c
