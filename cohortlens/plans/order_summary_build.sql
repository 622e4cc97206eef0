WITH p AS (
  SELECT DISTINCT ON (order_id) order_id, customer_id, order_status,
         order_purchase_timestamp, order_delivered_customer_date
  FROM purchases ORDER BY order_id),
h AS (
  SELECT p.*, b.customer_unique_id
  FROM p LEFT JOIN buyers b ON p.customer_id = b.customer_id),
ic AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.price, i.freight_value,
         pr.product_category_name AS cat_raw
  FROM purchase_items i LEFT JOIN products pr ON i.product_id = pr.product_id),
ik AS (
  SELECT order_id, order_item_id, min(price) AS price,
         coalesce(min(freight_value), 0) AS freight,
         arg_min(cat_raw, product_id) AS cat_raw
  FROM ic GROUP BY order_id, order_item_id),
ikc AS (
  SELECT ik.*,
         CASE WHEN coalesce(m.large, ik.cat_raw) IN ('home','sports_leisure',
              'electronics_and_multimedia','unknown','toys','auto',
              'tools_and_professional_material','health_and_beauty','pet_shop','baby',
              'watches_gifts','art_cinema_music','stationery','fashion','other','books',
              'security') THEN coalesce(m.large, ik.cat_raw) ELSE 'unknown' END AS cat
  FROM ik LEFT JOIN {{summary_category}} m ON ik.cat_raw = m.raw),
it AS (
  SELECT order_id, max(order_item_id) AS n_items,
         sum(price) + sum(freight) AS total_price,
         sum(CASE WHEN cat = 'home' THEN price ELSE 0 END) AS value_home,
         sum(CASE WHEN cat = 'sports_leisure' THEN price ELSE 0 END) AS value_sports_leisure,
         sum(CASE WHEN cat = 'electronics_and_multimedia' THEN price ELSE 0 END) AS value_electronics_and_multimedia,
         sum(CASE WHEN cat = 'unknown' THEN price ELSE 0 END) AS value_unknown,
         sum(CASE WHEN cat = 'toys' THEN price ELSE 0 END) AS value_toys,
         sum(CASE WHEN cat = 'auto' THEN price ELSE 0 END) AS value_auto,
         sum(CASE WHEN cat = 'tools_and_professional_material' THEN price ELSE 0 END) AS value_tools_and_professional_material,
         sum(CASE WHEN cat = 'health_and_beauty' THEN price ELSE 0 END) AS value_health_and_beauty,
         sum(CASE WHEN cat = 'pet_shop' THEN price ELSE 0 END) AS value_pet_shop,
         sum(CASE WHEN cat = 'baby' THEN price ELSE 0 END) AS value_baby,
         sum(CASE WHEN cat = 'watches_gifts' THEN price ELSE 0 END) AS value_watches_gifts,
         sum(CASE WHEN cat = 'art_cinema_music' THEN price ELSE 0 END) AS value_art_cinema_music,
         sum(CASE WHEN cat = 'stationery' THEN price ELSE 0 END) AS value_stationery,
         sum(CASE WHEN cat = 'fashion' THEN price ELSE 0 END) AS value_fashion,
         sum(CASE WHEN cat = 'other' THEN price ELSE 0 END) AS value_other,
         sum(CASE WHEN cat = 'books' THEN price ELSE 0 END) AS value_books,
         sum(CASE WHEN cat = 'security' THEN price ELSE 0 END) AS value_security,
         sum(freight) AS freight_value
  FROM ikc GROUP BY order_id),
pk AS (
  SELECT order_id, payment_sequential, min(payment_value) AS v,
         min(payment_type) AS t, max(payment_installments) AS inst
  FROM purchase_payments GROUP BY order_id, payment_sequential),
pkt AS (
  SELECT *, CASE WHEN t IN ('credit_card','debit_card','voucher','boleto','not_defined')
                 THEN t ELSE 'not_defined' END AS ptype FROM pk),
pt AS (
  SELECT order_id, sum(v) AS total_payment, max(inst) AS payment_installments,
         sum(CASE WHEN ptype = 'credit_card' THEN v ELSE 0 END) AS payment_value_credit_card,
         sum(CASE WHEN ptype = 'debit_card' THEN v ELSE 0 END) AS payment_value_debit_card,
         sum(CASE WHEN ptype = 'voucher' THEN v ELSE 0 END) AS payment_value_voucher,
         sum(CASE WHEN ptype = 'boleto' THEN v ELSE 0 END) AS payment_value_boleto,
         sum(CASE WHEN ptype = 'not_defined' THEN v ELSE 0 END) AS payment_value_not_defined
  FROM pkt GROUP BY order_id),
rv AS (
  SELECT order_id, avg(review_score) AS review_score
  FROM (SELECT DISTINCT * FROM purchase_reviews) GROUP BY order_id)
SELECT h.order_id, h.customer_unique_id, h.order_status,
       CASE WHEN h.order_status = 'delivered' THEN 'delivered' ELSE 'not_delivered' END AS binary_order_status,
       h.order_purchase_timestamp AS purchase_time,
       h.order_delivered_customer_date AS delivery_time,
       CAST(it.n_items AS INTEGER) AS n_items,
       CAST(coalesce(it.total_price, 0) AS DECIMAL(18,2)) AS order_cost,
       CAST(coalesce(it.total_price, 0) - coalesce(pt.total_payment, 0) AS DECIMAL(18,2)) AS order_cost_minus_payment,
       CAST(rv.review_score AS DOUBLE) AS review_score,
       CAST(pt.payment_installments AS INTEGER) AS payment_installments,
       CAST(floor((epoch_us(h.order_delivered_customer_date) - epoch_us(h.order_purchase_timestamp)) / 86400000000.0) AS INTEGER) AS days_between_purchase_and_delivery,
       CAST(hour(h.order_purchase_timestamp) AS INTEGER) AS hour_of_purchase,
       CAST(isodow(h.order_purchase_timestamp) - 1 AS INTEGER) AS weekday_of_purchase,
       CAST(coalesce(it.value_home, 0) AS DECIMAL(18,2)) AS value_home,
       CAST(coalesce(it.value_sports_leisure, 0) AS DECIMAL(18,2)) AS value_sports_leisure,
       CAST(coalesce(it.value_electronics_and_multimedia, 0) AS DECIMAL(18,2)) AS value_electronics_and_multimedia,
       CAST(coalesce(it.value_unknown, 0) AS DECIMAL(18,2)) AS value_unknown,
       CAST(coalesce(it.value_toys, 0) AS DECIMAL(18,2)) AS value_toys,
       CAST(coalesce(it.value_auto, 0) AS DECIMAL(18,2)) AS value_auto,
       CAST(coalesce(it.value_tools_and_professional_material, 0) AS DECIMAL(18,2)) AS value_tools_and_professional_material,
       CAST(coalesce(it.value_health_and_beauty, 0) AS DECIMAL(18,2)) AS value_health_and_beauty,
       CAST(coalesce(it.value_pet_shop, 0) AS DECIMAL(18,2)) AS value_pet_shop,
       CAST(coalesce(it.value_baby, 0) AS DECIMAL(18,2)) AS value_baby,
       CAST(coalesce(it.value_watches_gifts, 0) AS DECIMAL(18,2)) AS value_watches_gifts,
       CAST(coalesce(it.value_art_cinema_music, 0) AS DECIMAL(18,2)) AS value_art_cinema_music,
       CAST(coalesce(it.value_stationery, 0) AS DECIMAL(18,2)) AS value_stationery,
       CAST(coalesce(it.value_fashion, 0) AS DECIMAL(18,2)) AS value_fashion,
       CAST(coalesce(it.value_other, 0) AS DECIMAL(18,2)) AS value_other,
       CAST(coalesce(it.value_books, 0) AS DECIMAL(18,2)) AS value_books,
       CAST(coalesce(it.value_security, 0) AS DECIMAL(18,2)) AS value_security,
       CAST(coalesce(it.freight_value, 0) AS DECIMAL(18,2)) AS freight_value,
       CAST(coalesce(pt.payment_value_credit_card, 0) AS DECIMAL(18,2)) AS payment_value_credit_card,
       CAST(coalesce(pt.payment_value_debit_card, 0) AS DECIMAL(18,2)) AS payment_value_debit_card,
       CAST(coalesce(pt.payment_value_voucher, 0) AS DECIMAL(18,2)) AS payment_value_voucher,
       CAST(coalesce(pt.payment_value_boleto, 0) AS DECIMAL(18,2)) AS payment_value_boleto,
       CAST(coalesce(pt.payment_value_not_defined, 0) AS DECIMAL(18,2)) AS payment_value_not_defined
FROM h LEFT JOIN it ON h.order_id = it.order_id
       LEFT JOIN pt ON h.order_id = pt.order_id
       LEFT JOIN rv ON h.order_id = rv.order_id
