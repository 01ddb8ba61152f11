-- Current products no fact line refers to.
SELECT product_key, product_number, product_name, category, start_date FROM $dim_products p
WHERE NOT EXISTS (SELECT 1 FROM $fact_sales f WHERE f.product_key = p.product_key)
