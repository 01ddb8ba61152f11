-- Per order month: sales, units, distinct customers and orders of dated fact lines.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT customer_key) AS total_customers,
       count(DISTINCT order_number) AS total_orders
FROM $fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1
