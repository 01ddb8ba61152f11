-- Sales and units by subcategory, category subtotals and a grand total.
WITH l AS (
  SELECT f.sales_amount, f.quantity, p.category, p.sub_category
  FROM $fact_sales f LEFT JOIN $dim_products p ON p.product_key = f.product_key)
SELECT 'subcategory' AS level, category, sub_category, count(*) AS lines,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM l GROUP BY category, sub_category
UNION ALL
SELECT 'category', category, NULL, count(*), CAST(sum(sales_amount) AS BIGINT),
       CAST(sum(quantity) AS BIGINT)
FROM l GROUP BY category
UNION ALL
SELECT 'total', NULL, NULL, count(*), CAST(sum(sales_amount) AS BIGINT), CAST(sum(quantity) AS BIGINT)
FROM l
