-- Raw against silver row counts per extract, and sales totals across raw, silver and gold.
WITH c AS (
  SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS raw_rows,
         (SELECT count(*) FROM $silver_customers) AS silver_rows
  UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info),
         (SELECT count(*) FROM $silver_products)
  UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details),
         (SELECT count(*) FROM $silver_sales)
  UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12),
         (SELECT count(*) FROM $silver_demographics)
  UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101),
         (SELECT count(*) FROM $silver_locations)
  UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2),
         (SELECT count(*) FROM $silver_categories))
SELECT table_name, raw_rows, silver_rows, raw_rows - silver_rows AS dropped,
       CASE WHEN table_name = 'crm_sales_details'
            THEN (SELECT CAST(sum(sls_sales) AS BIGINT) FROM crm_sales_details) END AS raw_sales,
       CASE WHEN table_name = 'crm_sales_details'
            THEN (SELECT CAST(sum(sls_sales) AS BIGINT) FROM $silver_sales) END AS silver_sales,
       CASE WHEN table_name = 'crm_sales_details'
            THEN (SELECT CAST(sum(sales_amount) AS BIGINT) FROM $fact_sales) END AS gold_sales
FROM c
