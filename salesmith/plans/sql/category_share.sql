-- Each category's sales and its percentage of all fact sales.
WITH t AS (
  SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM $fact_sales f LEFT JOIN $dim_products p ON p.product_key = f.product_key
  GROUP BY p.category),
whole AS (SELECT sum(sales_amount) AS w FROM $fact_sales)
SELECT category, total_sales,
       CASE WHEN whole.w <> 0 THEN 100.0 * total_sales / whole.w END AS share_pct
FROM t, whole
