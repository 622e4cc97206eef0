SELECT customer_unique_id, monetary_value_sum, monetary_value_mean_per_order,
       total_number_of_purchases, max_number_of_items_ordered, min_number_of_items_ordered,
       mean_number_of_items_per_order, review_score_mean, review_score_min, review_score_max,
       days_delivery_min, days_delivery_max, days_delivery_mean
FROM {{customer_summary}} c
