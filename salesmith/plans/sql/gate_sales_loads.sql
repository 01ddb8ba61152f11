-- Per daily load: its bad lines by reason, whether at most 5% are bad, and the table after it.
WITH flagged AS (
  SELECT load_date, sls_order_dt IS NULL AS d, sls_sales IS NULL AS a, sls_price IS NULL AS p,
         sls_cust_id IS NULL OR sls_cust_id NOT IN (SELECT cst_id FROM $silver_customers) AS c,
         sls_prd_key IS NULL OR sls_prd_key NOT IN (
           SELECT prd_key FROM $silver_products WHERE prd_key IS NOT NULL) AS n
  FROM $clean_sales_loads),
counted AS (
  SELECT load_date, count(*) AS lines, count(*) FILTER (d OR a OR p OR c OR n) AS bad_lines,
         count(*) FILTER (d) AS bad_order_date, count(*) FILTER (a) AS no_amount,
         count(*) FILTER (p) AS no_price, count(*) FILTER (c) AS unknown_customer,
         count(*) FILTER (n) AS unknown_product
  FROM flagged GROUP BY load_date),
judged AS (SELECT *, 100 * bad_lines <= 5 * lines AS accepted FROM counted)
SELECT *, CAST((SELECT count(*) FROM crm_sales_details) + coalesce(
         sum(lines) FILTER (accepted) OVER (ORDER BY load_date), 0) AS BIGINT) AS table_lines
FROM judged
