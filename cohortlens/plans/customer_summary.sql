-- All 73 customer columns at 2017-06-01 00:00:00 (visible: purchased by
-- 2017-05-31 00:00:00).
WITH v AS (
  SELECT s.*, o.elapsed_days, o.day_moment, o.week_moment,
         o.delay_purchase_delivery,
         max(o.elapsed_days) OVER (PARTITION BY s.customer_unique_id) / 2.0 AS days_middle
  FROM {{order_summary_build}} s JOIN {{orders_as_of}} o ON s.order_id = o.order_id),
a AS (
  SELECT customer_unique_id,
    CAST(sum(order_cost) AS DOUBLE) AS monetary_value_sum,
    CAST(sum(order_cost) AS DOUBLE) / count(*) AS monetary_value_mean_per_order,
    CAST(count(*) AS BIGINT) AS total_number_of_purchases,
    CAST(max(n_items) AS INTEGER) AS max_number_of_items_ordered,
    CAST(min(n_items) AS INTEGER) AS min_number_of_items_ordered,
    CAST(sum(n_items) AS DOUBLE) / count(n_items) AS mean_number_of_items_per_order,
    sum(review_score) / count(review_score) AS review_score_mean,
    CAST(min(review_score) AS DOUBLE) AS review_score_min,
    CAST(max(review_score) AS DOUBLE) AS review_score_max,
    coalesce(bool_or(order_cost_minus_payment > 0), false) AS paid_less_than_due,
    coalesce(bool_or(binary_order_status = 'not_delivered'), false) AS has_had_a_non_delivered_order,
    coalesce(max(payment_installments) > 1, false) AS has_contracted_payment_installments,
    CAST(min(delay_purchase_delivery) AS INTEGER) AS days_delivery_min,
    CAST(max(delay_purchase_delivery) AS INTEGER) AS days_delivery_max,
    CAST(sum(delay_purchase_delivery) AS DOUBLE) / count(delay_purchase_delivery) AS days_delivery_mean,
    count(*) FILTER (WHERE week_moment = 'Monday-Thursday') AS wm0,
    count(*) FILTER (WHERE week_moment = 'Friday-Sunday') AS wm1,
    count(*) FILTER (WHERE day_moment = 'night') AS dm0,
    count(*) FILTER (WHERE day_moment = 'morning') AS dm1,
    count(*) FILTER (WHERE day_moment = 'midday') AS dm2,
    count(*) FILTER (WHERE day_moment = 'afternoon') AS dm3,
    count(*) FILTER (WHERE day_moment = 'evening') AS dm4,
    CAST(sum(value_home) AS DECIMAL(18,2)) AS value_home,
    CAST(sum(value_sports_leisure) AS DECIMAL(18,2)) AS value_sports_leisure,
    CAST(sum(value_electronics_and_multimedia) AS DECIMAL(18,2)) AS value_electronics_and_multimedia,
    CAST(sum(value_unknown) AS DECIMAL(18,2)) AS value_unknown,
    CAST(sum(value_toys) AS DECIMAL(18,2)) AS value_toys,
    CAST(sum(value_auto) AS DECIMAL(18,2)) AS value_auto,
    CAST(sum(value_tools_and_professional_material) AS DECIMAL(18,2)) AS value_tools_and_professional_material,
    CAST(sum(value_health_and_beauty) AS DECIMAL(18,2)) AS value_health_and_beauty,
    CAST(sum(value_pet_shop) AS DECIMAL(18,2)) AS value_pet_shop,
    CAST(sum(value_baby) AS DECIMAL(18,2)) AS value_baby,
    CAST(sum(value_watches_gifts) AS DECIMAL(18,2)) AS value_watches_gifts,
    CAST(sum(value_art_cinema_music) AS DECIMAL(18,2)) AS value_art_cinema_music,
    CAST(sum(value_stationery) AS DECIMAL(18,2)) AS value_stationery,
    CAST(sum(value_fashion) AS DECIMAL(18,2)) AS value_fashion,
    CAST(sum(value_other) AS DECIMAL(18,2)) AS value_other,
    CAST(sum(value_books) AS DECIMAL(18,2)) AS value_books,
    CAST(sum(value_security) AS DECIMAL(18,2)) AS value_security,
    CAST(sum(freight_value) AS DECIMAL(18,2)) AS freight_value,
    CAST(sum(payment_value_credit_card) AS DECIMAL(18,2)) AS payment_value_credit_card,
    CAST(sum(payment_value_debit_card) AS DECIMAL(18,2)) AS payment_value_debit_card,
    CAST(sum(payment_value_voucher) AS DECIMAL(18,2)) AS payment_value_voucher,
    CAST(sum(payment_value_boleto) AS DECIMAL(18,2)) AS payment_value_boleto,
    CAST(sum(payment_value_not_defined) AS DECIMAL(18,2)) AS payment_value_not_defined,
    CAST(min(elapsed_days) AS INTEGER) AS days_last_purchase,
    CAST(max(elapsed_days) AS INTEGER) AS days_first_purchase,
    max(days_middle) AS days_middle,
    CAST(count(*) FILTER (WHERE elapsed_days >= days_middle) AS BIGINT) AS number_of_purchases_first_half,
    CAST(count(*) FILTER (WHERE elapsed_days < days_middle) AS BIGINT) AS number_of_purchases_second_half,
    CAST(coalesce(sum(order_cost) FILTER (WHERE elapsed_days >= days_middle), 0) AS DECIMAL(18,2)) AS value_spent_first_half,
    CAST(coalesce(sum(order_cost) FILTER (WHERE elapsed_days < days_middle), 0) AS DECIMAL(18,2)) AS value_spent_second_half
  FROM v GROUP BY customer_unique_id),
r AS (
  SELECT a.*,
    CASE WHEN days_first_purchase > 90 THEN
      CASE WHEN value_spent_first_half <> 0 THEN round_even(CAST(value_spent_second_half AS DOUBLE) / CAST(value_spent_first_half AS DOUBLE) * 100, 0) / 100
           WHEN value_spent_second_half > 0 THEN 'inf'::DOUBLE
           WHEN value_spent_second_half < 0 THEN '-inf'::DOUBLE END
    ELSE 1.0 END AS vr,
    CASE WHEN days_first_purchase > 90 THEN
      CASE WHEN number_of_purchases_first_half <> 0 THEN round_even(CAST(number_of_purchases_second_half AS DOUBLE) / number_of_purchases_first_half * 100, 0) / 100
           WHEN number_of_purchases_second_half > 0 THEN 'inf'::DOUBLE END
    ELSE 1.0 END AS nr,
    greatest(wm0, wm1) AS wtop, greatest(dm0, dm1, dm2, dm3, dm4) AS dtop
  FROM a),
sh AS (
  SELECT r.*,
    CASE WHEN total_number_of_purchases > 1 AND (CASE WHEN wm0 = wtop THEN 1 ELSE 0 END + CASE WHEN wm1 = wtop THEN 1 ELSE 0 END) = 1
         THEN CASE WHEN wm0 = wtop THEN 'Monday-Thursday' ELSE 'Friday-Sunday' END END AS pw,
    CASE WHEN total_number_of_purchases > 1 AND (CASE WHEN dm0 = dtop THEN 1 ELSE 0 END + CASE WHEN dm1 = dtop THEN 1 ELSE 0 END
              + CASE WHEN dm2 = dtop THEN 1 ELSE 0 END + CASE WHEN dm3 = dtop THEN 1 ELSE 0 END + CASE WHEN dm4 = dtop THEN 1 ELSE 0 END) = 1
         THEN CASE WHEN dm0 = dtop THEN 'night' WHEN dm1 = dtop THEN 'morning' WHEN dm2 = dtop THEN 'midday'
                   WHEN dm3 = dtop THEN 'afternoon' ELSE 'evening' END END AS pd
  FROM r),
q AS (
  SELECT sh.*,
    CASE WHEN monetary_value_sum <> 0 THEN CAST(value_home AS DOUBLE) / monetary_value_sum WHEN value_home > 0 THEN 'inf'::DOUBLE WHEN value_home < 0 THEN '-inf'::DOUBLE END AS ratio_value_home,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_sports_leisure AS DOUBLE) / monetary_value_sum WHEN value_sports_leisure > 0 THEN 'inf'::DOUBLE WHEN value_sports_leisure < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_sports_leisure AS DOUBLE) / monetary_value_sum WHEN value_sports_leisure > 0 THEN 'inf'::DOUBLE WHEN value_sports_leisure < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_sports_leisure,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_electronics_and_multimedia AS DOUBLE) / monetary_value_sum WHEN value_electronics_and_multimedia > 0 THEN 'inf'::DOUBLE WHEN value_electronics_and_multimedia < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_electronics_and_multimedia AS DOUBLE) / monetary_value_sum WHEN value_electronics_and_multimedia > 0 THEN 'inf'::DOUBLE WHEN value_electronics_and_multimedia < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_electronics_and_multimedia,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_unknown AS DOUBLE) / monetary_value_sum WHEN value_unknown > 0 THEN 'inf'::DOUBLE WHEN value_unknown < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_unknown AS DOUBLE) / monetary_value_sum WHEN value_unknown > 0 THEN 'inf'::DOUBLE WHEN value_unknown < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_unknown,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_toys AS DOUBLE) / monetary_value_sum WHEN value_toys > 0 THEN 'inf'::DOUBLE WHEN value_toys < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_toys AS DOUBLE) / monetary_value_sum WHEN value_toys > 0 THEN 'inf'::DOUBLE WHEN value_toys < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_toys,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_auto AS DOUBLE) / monetary_value_sum WHEN value_auto > 0 THEN 'inf'::DOUBLE WHEN value_auto < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_auto AS DOUBLE) / monetary_value_sum WHEN value_auto > 0 THEN 'inf'::DOUBLE WHEN value_auto < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_auto,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_tools_and_professional_material AS DOUBLE) / monetary_value_sum WHEN value_tools_and_professional_material > 0 THEN 'inf'::DOUBLE WHEN value_tools_and_professional_material < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_tools_and_professional_material AS DOUBLE) / monetary_value_sum WHEN value_tools_and_professional_material > 0 THEN 'inf'::DOUBLE WHEN value_tools_and_professional_material < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_tools_and_professional_material,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_health_and_beauty AS DOUBLE) / monetary_value_sum WHEN value_health_and_beauty > 0 THEN 'inf'::DOUBLE WHEN value_health_and_beauty < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_health_and_beauty AS DOUBLE) / monetary_value_sum WHEN value_health_and_beauty > 0 THEN 'inf'::DOUBLE WHEN value_health_and_beauty < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_health_and_beauty,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_pet_shop AS DOUBLE) / monetary_value_sum WHEN value_pet_shop > 0 THEN 'inf'::DOUBLE WHEN value_pet_shop < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_pet_shop AS DOUBLE) / monetary_value_sum WHEN value_pet_shop > 0 THEN 'inf'::DOUBLE WHEN value_pet_shop < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_pet_shop,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_baby AS DOUBLE) / monetary_value_sum WHEN value_baby > 0 THEN 'inf'::DOUBLE WHEN value_baby < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_baby AS DOUBLE) / monetary_value_sum WHEN value_baby > 0 THEN 'inf'::DOUBLE WHEN value_baby < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_baby,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_watches_gifts AS DOUBLE) / monetary_value_sum WHEN value_watches_gifts > 0 THEN 'inf'::DOUBLE WHEN value_watches_gifts < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_watches_gifts AS DOUBLE) / monetary_value_sum WHEN value_watches_gifts > 0 THEN 'inf'::DOUBLE WHEN value_watches_gifts < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_watches_gifts,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_art_cinema_music AS DOUBLE) / monetary_value_sum WHEN value_art_cinema_music > 0 THEN 'inf'::DOUBLE WHEN value_art_cinema_music < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_art_cinema_music AS DOUBLE) / monetary_value_sum WHEN value_art_cinema_music > 0 THEN 'inf'::DOUBLE WHEN value_art_cinema_music < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_art_cinema_music,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_stationery AS DOUBLE) / monetary_value_sum WHEN value_stationery > 0 THEN 'inf'::DOUBLE WHEN value_stationery < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_stationery AS DOUBLE) / monetary_value_sum WHEN value_stationery > 0 THEN 'inf'::DOUBLE WHEN value_stationery < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_stationery,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_fashion AS DOUBLE) / monetary_value_sum WHEN value_fashion > 0 THEN 'inf'::DOUBLE WHEN value_fashion < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_fashion AS DOUBLE) / monetary_value_sum WHEN value_fashion > 0 THEN 'inf'::DOUBLE WHEN value_fashion < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_fashion,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_other AS DOUBLE) / monetary_value_sum WHEN value_other > 0 THEN 'inf'::DOUBLE WHEN value_other < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_other AS DOUBLE) / monetary_value_sum WHEN value_other > 0 THEN 'inf'::DOUBLE WHEN value_other < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_other,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_books AS DOUBLE) / monetary_value_sum WHEN value_books > 0 THEN 'inf'::DOUBLE WHEN value_books < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_books AS DOUBLE) / monetary_value_sum WHEN value_books > 0 THEN 'inf'::DOUBLE WHEN value_books < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_books,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_security AS DOUBLE) / monetary_value_sum WHEN value_security > 0 THEN 'inf'::DOUBLE WHEN value_security < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(value_security AS DOUBLE) / monetary_value_sum WHEN value_security > 0 THEN 'inf'::DOUBLE WHEN value_security < 0 THEN '-inf'::DOUBLE END) END AS ratio_value_security,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(freight_value AS DOUBLE) / monetary_value_sum WHEN freight_value > 0 THEN 'inf'::DOUBLE WHEN freight_value < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(freight_value AS DOUBLE) / monetary_value_sum WHEN freight_value > 0 THEN 'inf'::DOUBLE WHEN freight_value < 0 THEN '-inf'::DOUBLE END) END AS ratio_freight_value,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(payment_value_credit_card AS DOUBLE) / monetary_value_sum WHEN payment_value_credit_card > 0 THEN 'inf'::DOUBLE WHEN payment_value_credit_card < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(payment_value_credit_card AS DOUBLE) / monetary_value_sum WHEN payment_value_credit_card > 0 THEN 'inf'::DOUBLE WHEN payment_value_credit_card < 0 THEN '-inf'::DOUBLE END) END AS ratio_payment_value_credit_card,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(payment_value_debit_card AS DOUBLE) / monetary_value_sum WHEN payment_value_debit_card > 0 THEN 'inf'::DOUBLE WHEN payment_value_debit_card < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(payment_value_debit_card AS DOUBLE) / monetary_value_sum WHEN payment_value_debit_card > 0 THEN 'inf'::DOUBLE WHEN payment_value_debit_card < 0 THEN '-inf'::DOUBLE END) END AS ratio_payment_value_debit_card,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(payment_value_voucher AS DOUBLE) / monetary_value_sum WHEN payment_value_voucher > 0 THEN 'inf'::DOUBLE WHEN payment_value_voucher < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(payment_value_voucher AS DOUBLE) / monetary_value_sum WHEN payment_value_voucher > 0 THEN 'inf'::DOUBLE WHEN payment_value_voucher < 0 THEN '-inf'::DOUBLE END) END AS ratio_payment_value_voucher,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(payment_value_boleto AS DOUBLE) / monetary_value_sum WHEN payment_value_boleto > 0 THEN 'inf'::DOUBLE WHEN payment_value_boleto < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(payment_value_boleto AS DOUBLE) / monetary_value_sum WHEN payment_value_boleto > 0 THEN 'inf'::DOUBLE WHEN payment_value_boleto < 0 THEN '-inf'::DOUBLE END) END AS ratio_payment_value_boleto,
    CASE WHEN (CASE WHEN monetary_value_sum <> 0 THEN CAST(payment_value_not_defined AS DOUBLE) / monetary_value_sum WHEN payment_value_not_defined > 0 THEN 'inf'::DOUBLE WHEN payment_value_not_defined < 0 THEN '-inf'::DOUBLE END) > 1 THEN 1.0 ELSE (CASE WHEN monetary_value_sum <> 0 THEN CAST(payment_value_not_defined AS DOUBLE) / monetary_value_sum WHEN payment_value_not_defined > 0 THEN 'inf'::DOUBLE WHEN payment_value_not_defined < 0 THEN '-inf'::DOUBLE END) END AS ratio_payment_value_not_defined
  FROM sh)
SELECT customer_unique_id, monetary_value_sum, monetary_value_mean_per_order,
  total_number_of_purchases, max_number_of_items_ordered, min_number_of_items_ordered,
  mean_number_of_items_per_order, review_score_mean, review_score_min, review_score_max,
  paid_less_than_due, has_had_a_non_delivered_order, has_contracted_payment_installments,
  days_delivery_min, days_delivery_max, days_delivery_mean,
  pw AS preferred_week_moment_to_purchase, pd AS preferred_day_moment_to_purchase,
  value_home, value_sports_leisure, value_electronics_and_multimedia, value_unknown, value_toys, value_auto, value_tools_and_professional_material, value_health_and_beauty, value_pet_shop, value_baby, value_watches_gifts, value_art_cinema_music, value_stationery, value_fashion, value_other, value_books, value_security, freight_value, payment_value_credit_card, payment_value_debit_card, payment_value_voucher, payment_value_boleto, payment_value_not_defined,
  days_last_purchase, days_first_purchase, days_middle, number_of_purchases_first_half,
  number_of_purchases_second_half, value_spent_first_half, value_spent_second_half,
  CASE WHEN vr > 10 THEN 10.0 ELSE vr END AS value_ratio_p2_p1, nr AS n_purchases_ratio_p2_p1,
  ratio_value_home, ratio_value_sports_leisure, ratio_value_electronics_and_multimedia, ratio_value_unknown, ratio_value_toys, ratio_value_auto, ratio_value_tools_and_professional_material, ratio_value_health_and_beauty, ratio_value_pet_shop, ratio_value_baby, ratio_value_watches_gifts, ratio_value_art_cinema_music, ratio_value_stationery, ratio_value_fashion, ratio_value_other, ratio_value_books, ratio_value_security, ratio_freight_value, ratio_payment_value_credit_card, ratio_payment_value_debit_card, ratio_payment_value_voucher, ratio_payment_value_boleto, ratio_payment_value_not_defined,
  ratio_value_sports_leisure + ratio_value_unknown + ratio_value_toys + ratio_value_auto + ratio_value_tools_and_professional_material + ratio_value_pet_shop + ratio_value_baby + ratio_value_watches_gifts + ratio_value_art_cinema_music + ratio_value_stationery + ratio_value_fashion + ratio_value_other + ratio_value_books + ratio_value_security AS new_ratio_value_other
FROM q
