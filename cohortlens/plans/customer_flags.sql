SELECT customer_unique_id, paid_less_than_due, has_had_a_non_delivered_order,
       has_contracted_payment_installments
FROM {{customer_summary}} c
