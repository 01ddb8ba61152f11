-- Customer dimension rows no fact line refers to.
SELECT customer_key, customer_id, customer_number, create_date FROM $dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM $fact_sales f WHERE f.customer_key = c.customer_key)
