-- Nearest-rank median and 90th percentile of ship delay per order year.
WITH d AS (
  SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year,
         datediff('day', sls_order_dt, sls_ship_dt) AS delay
  FROM $silver_sales WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL),
h AS (SELECT order_year, delay, count(*) AS n FROM d GROUP BY 1, 2),
c AS (
  SELECT *, sum(n) OVER (PARTITION BY order_year ORDER BY delay) AS cum,
         sum(n) OVER (PARTITION BY order_year) AS tot
  FROM h)
SELECT order_year, CAST(max(tot) AS BIGINT) AS lines,
       CAST(min(delay) FILTER (WHERE cum * 2 >= tot) AS INTEGER) AS p50_days,
       CAST(min(delay) FILTER (WHERE cum * 10 >= tot * 9) AS INTEGER) AS p90_days
FROM c GROUP BY order_year
