SELECT customer_unique_id, days_last_purchase, days_first_purchase, days_middle,
       number_of_purchases_first_half, number_of_purchases_second_half,
       value_spent_first_half, value_spent_second_half
FROM {{customer_summary}} c
