-- Per order month of clean lines: shipped lines, ship delay statistics, late and early shipments.
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month,
       count(*) AS lines, count(sls_ship_dt) AS shipped_lines,
       avg(datediff('day', sls_order_dt, sls_ship_dt)) AS avg_ship_days,
       CAST(min(datediff('day', sls_order_dt, sls_ship_dt)) AS INTEGER) AS min_ship_days,
       CAST(max(datediff('day', sls_order_dt, sls_ship_dt)) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS early_ship_lines
FROM $silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
