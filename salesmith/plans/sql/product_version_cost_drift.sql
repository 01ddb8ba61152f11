-- Per product: units sold at the cost valid then, against today's cost.
WITH c AS (
  SELECT prd_key, prd_cost, row_number() OVER (
           PARTITION BY prd_key
           ORDER BY prd_start_dt DESC NULLS LAST, prd_id ASC NULLS LAST, cat_id ASC NULLS LAST,
                    prd_cost ASC NULLS LAST) AS rn
  FROM $silver_products WHERE prd_end_dt IS NULL),
l AS (
  SELECT s.*, c.prd_cost AS current_cost,
         s.version_start IS NOT NULL AND s.quantity IS NOT NULL AS compared
  FROM $product_version_at_sale s LEFT JOIN c ON c.prd_key = s.product_number AND c.rn = 1),
p AS (
  SELECT product_number, max(current_cost) AS current_cost,
         count(*) FILTER (compared) AS compared_lines, count(*) FILTER (NOT compared) AS other_lines,
         CAST(sum(quantity) FILTER (compared) AS BIGINT) AS units,
         CAST(sum(quantity * version_cost) FILTER (compared) AS BIGINT) AS cost_at_sale,
         CAST(sum(quantity * current_cost) FILTER (compared) AS BIGINT) AS cost_now
  FROM l GROUP BY product_number)
SELECT *, (cost_at_sale - cost_now) / nullif(units, 0) AS drift_per_unit,
       100 * (cost_at_sale - cost_now) / nullif(cost_now, 0) AS drift_pct
FROM p
