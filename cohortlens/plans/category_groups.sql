SELECT p.product_id, p.product_category_name,
       coalesce(m.large, p.product_category_name) AS large_category,
       CASE WHEN m.large IN ('home', 'electronics_and_multimedia', 'health_and_beauty')
            THEN m.large ELSE 'other' END AS main_category
FROM (SELECT DISTINCT ON (product_id) * FROM products ORDER BY product_id) p
LEFT JOIN {{summary_category}} m ON p.product_category_name = m.raw
