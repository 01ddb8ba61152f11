-- Category codes of current products that the category extract lacks, with affected sales.
WITH m AS (
  SELECT p.* FROM $dim_products p
  WHERE NOT EXISTS (SELECT 1 FROM erp_px_cat_g1v2 c WHERE c.id = p.category_id)),
pc AS (SELECT category_id, count(*) AS products FROM m GROUP BY category_id),
fc AS (
  SELECT m.category_id, count(*) AS fact_rows, CAST(sum(f.sales_amount) AS BIGINT) AS sales
  FROM $fact_sales f JOIN m ON m.product_key = f.product_key GROUP BY m.category_id)
SELECT pc.category_id, pc.products, coalesce(fc.fact_rows, 0) AS fact_rows, fc.sales
FROM pc LEFT JOIN fc ON fc.category_id IS NOT DISTINCT FROM pc.category_id
