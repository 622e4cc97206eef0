SELECT * FROM {{customer_features_as_of}} f ORDER BY customer_unique_id LIMIT 5
