-- The ten customer keys with the highest sales, ties kept, with order counts.
WITH t AS (
  SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         count(DISTINCT order_number) AS total_orders
  FROM $fact_sales WHERE customer_key IS NOT NULL
  GROUP BY customer_key HAVING sum(sales_amount) IS NOT NULL),
r AS (SELECT *, rank() OVER (ORDER BY total_sales DESC) AS rk FROM t)
SELECT r.customer_key, c.customer_number,
       concat_ws('', c.first_name, ' ', c.last_name) AS customer_name,
       r.total_sales, r.total_orders, CAST(r.rk AS INTEGER) AS rank
FROM r LEFT JOIN $dim_customers c ON c.customer_key = r.customer_key
WHERE r.rk <= 10
