SELECT customer_unique_id, ratio_value_home, ratio_value_sports_leisure,
       ratio_value_electronics_and_multimedia, ratio_value_unknown, ratio_value_toys,
       ratio_value_auto, ratio_value_tools_and_professional_material,
       ratio_value_health_and_beauty, ratio_value_pet_shop, ratio_value_baby,
       ratio_value_watches_gifts, ratio_value_art_cinema_music, ratio_value_stationery,
       ratio_value_fashion, ratio_value_other, ratio_value_books, ratio_value_security,
       ratio_freight_value, ratio_payment_value_credit_card, ratio_payment_value_debit_card,
       ratio_payment_value_voucher, ratio_payment_value_boleto,
       ratio_payment_value_not_defined, new_ratio_value_other
FROM {{customer_summary}} c
