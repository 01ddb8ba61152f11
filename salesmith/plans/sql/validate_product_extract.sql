-- Findings of the four product-extract checks with their row counts.
SELECT 'duplicate_id' AS "check", CAST(prd_id AS VARCHAR) AS value, count(*) AS rows
FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
UNION ALL
SELECT 'line_profile', prd_line, count(*) FROM crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'padded_name', prd_nm, count(*) FROM crm_prd_info
WHERE prd_nm <> trim(prd_nm, ' ') GROUP BY prd_nm
UNION ALL
SELECT 'bad_cost', CAST(prd_cost AS VARCHAR), count(*) FROM crm_prd_info
WHERE prd_cost < 0 OR prd_cost IS NULL GROUP BY prd_cost
