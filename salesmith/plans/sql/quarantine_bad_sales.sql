-- Raw lines that cannot be loaded cleanly, with their reasons in a fixed order.
SELECT * FROM (
SELECT r.*,
       list_filter([
         CASE WHEN NOT (sls_order_dt BETWEEN 10000000 AND 99999999)
                OR sls_order_dt IS NULL
                OR try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') IS NULL
              THEN 'bad_order_date' END,
         CASE WHEN (CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                              OR sls_sales <> sls_quantity * abs(sls_price)
                         THEN sls_quantity * abs(sls_price) ELSE sls_sales END) IS NULL
              THEN 'no_amount' END,
         CASE WHEN (CASE WHEN sls_price IS NULL OR sls_price <= 0
                         THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END) IS NULL
              THEN 'no_price' END,
         CASE WHEN sls_cust_id IS NULL
                OR NOT EXISTS (SELECT 1 FROM $silver_customers c WHERE c.cst_id = r.sls_cust_id)
              THEN 'unknown_customer' END,
         CASE WHEN NOT EXISTS (SELECT 1 FROM $silver_products p WHERE p.prd_key = r.sls_prd_key)
              THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS reasons
FROM crm_sales_details r) flagged
WHERE len(reasons) > 0
