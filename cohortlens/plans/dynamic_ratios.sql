SELECT customer_unique_id, value_ratio_p2_p1, n_purchases_ratio_p2_p1
FROM {{customer_summary}} c
