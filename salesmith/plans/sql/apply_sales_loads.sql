-- Per daily load: its lines, orders not seen before, months and sales, and the table after it.
WITH e AS (SELECT * FROM $silver_sales),
l AS (SELECT * FROM $clean_sales_loads),
f AS (
  SELECT sls_ord_nm, min(load_date) AS load_date FROM l
  WHERE sls_ord_nm NOT IN (SELECT sls_ord_nm FROM e WHERE sls_ord_nm IS NOT NULL)
  GROUP BY sls_ord_nm),
n AS (SELECT load_date, count(*) AS new_orders FROM f GROUP BY load_date),
p AS (
  SELECT load_date, count(*) AS lines,
         count(DISTINCT date_trunc('month', sls_order_dt))
           + CASE WHEN count(*) > count(sls_order_dt) THEN 1 ELSE 0 END AS months,
         CAST(sum(sls_sales) AS BIGINT) AS sales
  FROM l GROUP BY load_date)
SELECT load_date, lines, coalesce(new_orders, 0) AS new_orders, months, sales,
       CAST((SELECT count(*) FROM e) + sum(lines) OVER (ORDER BY load_date) AS BIGINT) AS table_lines,
       CAST((SELECT sum(sls_sales) FROM e) + sum(sales) OVER (ORDER BY load_date) AS BIGINT) AS table_sales
FROM p LEFT JOIN n USING (load_date)
