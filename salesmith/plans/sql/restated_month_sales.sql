-- Per month: sales known at its end, and sales of lines that arrived later.
WITH l AS (
  SELECT coalesce(sls_order_dt, sls_ship_dt) AS day, sls_sales, CAST(NULL AS DATE) AS load_date
  FROM $silver_sales
  UNION ALL
  SELECT coalesce(sls_order_dt, sls_ship_dt), sls_sales, load_date FROM $clean_sales_loads),
m AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS order_month, sls_sales, load_date,
         coalesce(load_date > last_day(day), false) AS late
  FROM l WHERE day IS NOT NULL),
s AS (
  SELECT order_month, coalesce(sum(sls_sales) FILTER (NOT late), 0) AS closed_sales,
         coalesce(sum(sls_sales) FILTER (late), 0) AS late_sales,
         count(*) FILTER (late) AS late_lines, max(load_date) FILTER (late) AS last_change
  FROM m GROUP BY order_month)
SELECT order_month, CAST(closed_sales AS BIGINT) AS closed_sales,
       CAST(late_sales AS BIGINT) AS late_sales,
       CAST(closed_sales + late_sales AS BIGINT) AS final_sales, late_lines,
       100 * late_sales / nullif(closed_sales, 0) AS change_pct, last_change
FROM s
