-- Business keys held by several dimension rows and the fact rows they add.
WITH dc AS (SELECT customer_id, count(*) AS dim_rows FROM $dim_customers
            WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) >= 2),
dp AS (SELECT product_number, count(*) AS dim_rows FROM $dim_products
       WHERE product_number IS NOT NULL GROUP BY product_number HAVING count(*) >= 2),
fact AS (SELECT * FROM $fact_sales),
lines AS (SELECT * FROM $silver_sales),
fc AS (SELECT c.customer_id, count(*) AS n FROM fact f JOIN $dim_customers c
       ON c.customer_key = f.customer_key GROUP BY c.customer_id),
fp AS (SELECT p.product_number, count(*) AS n FROM fact f JOIN $dim_products p
       ON p.product_key = f.product_key GROUP BY p.product_number),
lc AS (SELECT sls_cust_id, count(*) AS n FROM lines GROUP BY sls_cust_id),
lp AS (SELECT sls_prd_key, count(*) AS n FROM lines GROUP BY sls_prd_key)
SELECT 'customer' AS dimension, CAST(dc.customer_id AS VARCHAR) AS business_key, dc.dim_rows,
       coalesce(fc.n, 0) AS fact_rows, coalesce(fc.n, 0) - coalesce(lc.n, 0) AS extra_rows
FROM dc LEFT JOIN fc USING (customer_id) LEFT JOIN lc ON lc.sls_cust_id = dc.customer_id
UNION ALL
SELECT 'product', dp.product_number, dp.dim_rows, coalesce(fp.n, 0),
       coalesce(fp.n, 0) - coalesce(lp.n, 0)
FROM dp LEFT JOIN fp USING (product_number) LEFT JOIN lp ON lp.sls_prd_key = dp.product_number
