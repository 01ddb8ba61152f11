-- Monthly sales with a running total, and the running mean of monthly average prices.
WITH m AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales, avg(price) AS avg_price
  FROM $fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT order_month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_month ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS running_total_sales,
       avg_price,
       avg(avg_price) OVER (ORDER BY order_month ROWS UNBOUNDED PRECEDING) AS moving_avg_price
FROM m
