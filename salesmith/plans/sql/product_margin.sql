-- Gross margin per product number, lines costed at the version valid on their order date.
WITH v AS (
  SELECT *, (version_start IS NOT NULL AND sales_amount IS NOT NULL AND quantity IS NOT NULL
             AND version_cost IS NOT NULL) AS resolved
  FROM $product_version_at_sale),
g AS (
  SELECT product_number,
         count(*) FILTER (WHERE resolved) AS resolved_lines,
         count(*) FILTER (WHERE NOT resolved) AS unresolved_lines,
         CAST(sum(sales_amount) FILTER (WHERE resolved) AS BIGINT) AS sales,
         CAST(sum(CAST(quantity AS BIGINT) * version_cost) FILTER (WHERE resolved) AS BIGINT) AS cost
  FROM v GROUP BY product_number)
SELECT product_number, resolved_lines, unresolved_lines, sales, cost, sales - cost AS margin,
       CASE WHEN sales <> 0 THEN 100.0 * (sales - cost) / sales END AS margin_pct
FROM g
