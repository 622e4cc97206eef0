SELECT order_id, payment_value_credit_card, payment_value_debit_card,
       payment_value_voucher, payment_value_boleto, payment_value_not_defined
FROM {{order_summary_build}} s
