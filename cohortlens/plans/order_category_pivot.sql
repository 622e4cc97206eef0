SELECT order_id, value_home, value_sports_leisure, value_electronics_and_multimedia,
       value_unknown, value_toys, value_auto, value_tools_and_professional_material,
       value_health_and_beauty, value_pet_shop, value_baby, value_watches_gifts,
       value_art_cinema_music, value_stationery, value_fashion, value_other,
       value_books, value_security, freight_value
FROM {{order_summary_build}} s
