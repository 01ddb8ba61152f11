-- Per load: lines with an earlier order date than a line of an earlier load.
WITH first AS (SELECT min(load_date) - INTERVAL 1 DAY AS day FROM crm_sales_loads),
l AS (
  SELECT CAST(first.day AS DATE) AS load_date, sls_ord_nm, sls_order_dt, sls_sales, false AS listed
  FROM $silver_sales, first
  UNION ALL
  SELECT load_date, sls_ord_nm, sls_order_dt, sls_sales, true FROM $clean_sales_loads),
d AS (SELECT *, CASE WHEN sls_order_dt <= load_date THEN sls_order_dt END AS day FROM l),
m AS (
  SELECT d.*, max(day) OVER (ORDER BY load_date RANGE BETWEEN UNBOUNDED PRECEDING
                                                    AND INTERVAL 1 DAY PRECEDING) AS newest
  FROM d)
SELECT load_date, count(*) AS lines, count(*) FILTER (day IS NULL) AS undated_lines,
       count(*) FILTER (day < newest) AS late_lines,
       count(DISTINCT sls_ord_nm) FILTER (day < newest) AS late_orders,
       CAST(sum(sls_sales) FILTER (day < newest) AS BIGINT) AS late_sales,
       CAST(max(newest - day) FILTER (day < newest) AS INTEGER) AS max_days_late
FROM m WHERE listed GROUP BY load_date
