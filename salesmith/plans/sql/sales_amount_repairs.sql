-- Raw lines touched by each amount or price repair, with the net change of line amounts.
WITH l AS (
  SELECT sls_sales AS s, sls_quantity AS q, sls_price AS p,
         CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
              THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS cs,
         CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // nullif(sls_quantity, 0)
              ELSE sls_price END AS cp,
         coalesce(sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price),
                  false) AS sales_replaced
  FROM crm_sales_details),
k AS (
  SELECT 'sales_replaced' AS kind, sales_replaced AS hit, cs - s AS change FROM l
  UNION ALL SELECT 'price_replaced', p IS NULL OR p <= 0, cs - s FROM l
  UNION ALL SELECT 'sales_missing', cs IS NULL, cs - s FROM l
  UNION ALL SELECT 'price_missing', cp IS NULL, cs - s FROM l
  UNION ALL SELECT 'still_inconsistent',
                   cs IS NOT NULL AND q IS NOT NULL AND cp IS NOT NULL AND cs <> q * cp, cs - s FROM l)
SELECT kind, count(*) FILTER (WHERE hit) AS rows,
       CAST(sum(change) FILTER (WHERE hit) AS BIGINT) AS amount_change
FROM k GROUP BY kind
