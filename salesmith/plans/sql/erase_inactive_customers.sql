-- Per table: rows before, rows removed (or lines cleared of their customer), rows after.
WITH lines AS (
  SELECT sls_cust_id, sls_order_dt, sls_ship_dt FROM $silver_sales
  UNION ALL
  SELECT sls_cust_id, sls_order_dt, sls_ship_dt FROM $clean_sales_loads),
active AS (
  SELECT cst_id FROM crm_cust_info WHERE cst_create_date > DATE '$as_of' - INTERVAL 36 MONTH
  UNION
  SELECT sls_cust_id FROM lines
  WHERE coalesce(sls_order_dt, sls_ship_dt) > DATE '$as_of' - INTERVAL 36 MONTH),
inactive AS (
  SELECT DISTINCT cst_id FROM crm_cust_info
  WHERE cst_id IS NOT NULL AND cst_id NOT IN (SELECT cst_id FROM active WHERE cst_id IS NOT NULL)),
keys AS (
  SELECT cst_key FROM crm_cust_info
  WHERE cst_id IN (SELECT cst_id FROM inactive) AND cst_key IS NOT NULL
  EXCEPT
  SELECT cst_key FROM crm_cust_info
  WHERE cst_id IS NOT NULL AND cst_id NOT IN (SELECT cst_id FROM inactive)),
counts AS (
  SELECT 'crm_cust_info' AS table_name, count(*) AS rows_before, count(*) FILTER (
           cst_id IN (SELECT cst_id FROM inactive)
           OR (cst_id IS NULL AND cst_key IN (SELECT cst_key FROM keys))) AS erased
  FROM crm_cust_info
  UNION ALL
  SELECT 'erp_cust_az12', count(*), count(*) FILTER (cid IN (SELECT cst_key FROM keys))
  FROM $silver_demographics
  UNION ALL
  SELECT 'erp_loc_a101', count(*), count(*) FILTER (cid IN (SELECT cst_key FROM keys))
  FROM $silver_locations
  UNION ALL
  SELECT 'crm_sales_details', count(*), count(*) FILTER (sls_cust_id IN (SELECT cst_id FROM inactive))
  FROM crm_sales_details
  UNION ALL
  SELECT 'crm_sales_loads', count(*), count(*) FILTER (sls_cust_id IN (SELECT cst_id FROM inactive))
  FROM crm_sales_loads)
SELECT table_name, rows_before, erased,
       CASE WHEN table_name LIKE '%sales%' THEN rows_before ELSE rows_before - erased END AS rows_after
FROM counts
