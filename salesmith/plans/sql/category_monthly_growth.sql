-- Per category and month: sales against the previous calendar month, with growth in percent.
WITH m AS (
  SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
         CAST(sum(f.sales_amount) AS BIGINT) AS sales
  FROM $fact_sales f LEFT JOIN $dim_products p ON p.product_key = f.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.order_month, a.sales, b.sales AS prev_sales,
       CASE WHEN b.sales <> 0 THEN 100.0 * (a.sales - b.sales) / b.sales END AS growth_pct
FROM m a LEFT JOIN m b
  ON b.category IS NOT DISTINCT FROM a.category AND b.order_month = a.order_month - INTERVAL 1 MONTH
