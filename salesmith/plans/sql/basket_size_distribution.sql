-- Orders by number of lines, with average units per order.
WITH o AS (
  SELECT sls_ord_nm, count(*) AS lines, sum(sls_quantity) AS units
  FROM $silver_sales WHERE sls_ord_nm IS NOT NULL GROUP BY sls_ord_nm)
SELECT lines AS lines_per_order, count(*) AS orders, avg(units) AS avg_units
FROM o GROUP BY lines
