-- Rule violations per raw table: one row per (table, rule) that applies.
WITH
copies AS (
  SELECT 'purchases' AS table_name, (SELECT count(*) FROM purchases) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS n
  UNION ALL SELECT 'buyers', (SELECT count(*) FROM buyers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM buyers))
  UNION ALL SELECT 'purchase_items', (SELECT count(*) FROM purchase_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_items))
  UNION ALL SELECT 'products', (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
  UNION ALL SELECT 'purchase_payments', (SELECT count(*) FROM purchase_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_payments))
  UNION ALL SELECT 'purchase_reviews', (SELECT count(*) FROM purchase_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_reviews))
  UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers))
),
null_keys AS (
  SELECT 'purchases' AS table_name, count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL) AS n FROM purchases
  UNION ALL SELECT 'buyers', count(*) FILTER (WHERE customer_id IS NULL) FROM buyers
  UNION ALL SELECT 'purchase_items', count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR order_item_id IS NULL) FROM purchase_items
  UNION ALL SELECT 'products', count(*) FILTER (WHERE product_id IS NULL) FROM products
  UNION ALL SELECT 'purchase_payments', count(*) FILTER (WHERE order_id IS NULL OR payment_sequential IS NULL) FROM purchase_payments
  UNION ALL SELECT 'purchase_reviews', count(*) FILTER (WHERE order_id IS NULL OR review_id IS NULL) FROM purchase_reviews
  UNION ALL SELECT 'sellers', count(*) FILTER (WHERE seller_id IS NULL) FROM sellers
),
orphans AS (
  SELECT 'purchases' AS table_name,
         count(*) FILTER (WHERE customer_id IS NOT NULL
                          AND customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)) AS n
  FROM purchases
  UNION ALL
  SELECT 'purchase_items',
         count(*) FILTER (WHERE (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL))
                             OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL))
                             OR (seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)))
  FROM purchase_items
  UNION ALL
  SELECT 'purchase_payments',
         count(*) FILTER (WHERE order_id IS NOT NULL
                          AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL))
  FROM purchase_payments
  UNION ALL
  SELECT 'purchase_reviews',
         count(*) FILTER (WHERE order_id IS NOT NULL
                          AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL))
  FROM purchase_reviews
),
conflicting AS (
  SELECT 'purchase_items' AS table_name, count(*) AS n
  FROM purchase_items i
  JOIN (SELECT order_id, order_item_id
        FROM (SELECT DISTINCT * FROM purchase_items)
        GROUP BY order_id, order_item_id
        HAVING count(*) > 1) k
    ON i.order_id = k.order_id AND i.order_item_id = k.order_item_id
),
singles AS (
  SELECT 'purchases' AS table_name, 'delivered_before_purchase' AS rule,
         count(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) AS n
  FROM purchases
  UNION ALL
  SELECT 'purchase_payments', 'bad_payment_type',
         count(*) FILTER (WHERE payment_type IS NULL OR payment_type NOT IN
                          ('credit_card', 'debit_card', 'voucher', 'boleto', 'not_defined'))
  FROM purchase_payments
  UNION ALL
  SELECT 'purchase_reviews', 'bad_score',
         count(*) FILTER (WHERE review_score IS NULL OR review_score < 1 OR review_score > 5)
  FROM purchase_reviews
)
SELECT table_name, 'repeated_row' AS rule, CAST(n AS BIGINT) AS n_rows FROM copies
UNION ALL SELECT table_name, 'null_key', CAST(n AS BIGINT) FROM null_keys
UNION ALL SELECT table_name, 'orphan', CAST(n AS BIGINT) FROM orphans
UNION ALL SELECT table_name, 'conflicting_copy', CAST(n AS BIGINT) FROM conflicting
UNION ALL SELECT table_name, rule, CAST(n AS BIGINT) FROM singles
