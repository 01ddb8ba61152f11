-- The five best-selling current products per category, ties kept.
WITH t AS (
  SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM $fact_sales WHERE product_key IS NOT NULL
  GROUP BY product_key HAVING sum(sales_amount) IS NOT NULL),
r AS (
  SELECT p.category, t.product_key, p.product_name, t.total_sales,
         rank() OVER (PARTITION BY p.category ORDER BY t.total_sales DESC) AS rk
  FROM t JOIN $dim_products p ON p.product_key = t.product_key)
SELECT category, product_key, product_name, total_sales, CAST(rk AS INTEGER) AS rank
FROM r WHERE rk <= 5
