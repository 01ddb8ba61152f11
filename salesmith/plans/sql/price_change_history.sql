-- Cost change of each product version against the one before it, per raw product key.
WITH r AS (
  SELECT *, CAST(coalesce(prd_cost, 0) AS INTEGER) AS cost,
         lag(CAST(coalesce(prd_cost, 0) AS INTEGER)) OVER (
           PARTITION BY prd_key
           ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
                    prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_end_dt ASC NULLS LAST)
           AS prev_cost
  FROM crm_prd_info)
SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key,
       CAST(CAST(prd_start_dt AS DATE) AS TIMESTAMP) AS prd_start_dt, cost AS prd_cost, prev_cost,
       CAST(cost - prev_cost AS INTEGER) AS cost_change,
       CASE WHEN prev_cost <> 0 THEN 100.0 * (cost - prev_cost) / prev_cost END AS change_pct
FROM r
