-- Raw lines per kind of date defect, including shipments and due dates before the order.
WITH raw AS (
  SELECT 'order' AS date_column, sls_order_dt AS v FROM crm_sales_details
  UNION ALL SELECT 'ship', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'due', sls_due_dt FROM crm_sales_details),
parsed AS (
  SELECT CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
              THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END AS o,
         CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
              THEN try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') END AS s,
         CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
              THEN try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') END AS d
  FROM crm_sales_details),
problems AS (
  SELECT date_column, 'null' AS problem, count(*) FILTER (WHERE v IS NULL) AS rows FROM raw GROUP BY 1
  UNION ALL
  SELECT date_column, 'zero', count(*) FILTER (WHERE v = 0) FROM raw GROUP BY 1
  UNION ALL
  SELECT date_column, 'wrong_length',
         count(*) FILTER (WHERE v <> 0 AND length(CAST(v AS VARCHAR)) <> 8) FROM raw GROUP BY 1
  UNION ALL
  SELECT date_column, 'impossible',
         count(*) FILTER (WHERE length(CAST(v AS VARCHAR)) = 8
                          AND (v < 0 OR try_strptime(CAST(v AS VARCHAR), '%Y%m%d') IS NULL))
  FROM raw GROUP BY 1
  UNION ALL
  SELECT 'ship', 'before_order', count(*) FILTER (WHERE s < o) FROM parsed
  UNION ALL
  SELECT 'due', 'before_order', count(*) FILTER (WHERE d < o) FROM parsed)
SELECT date_column, problem, CAST(rows AS BIGINT) AS rows FROM problems
