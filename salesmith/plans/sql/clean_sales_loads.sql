-- The lines of the daily loads, cleaned like those of the extract.
SELECT arrival_id, load_date, sls_ord_nm, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
            THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> sls_quantity * abs(sls_price)
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0
                 THEN sls_sales // nullif(sls_quantity, 0) ELSE sls_price END AS INTEGER) AS sls_price,
       TIMESTAMP '$load_time' AS dwh_create_date
FROM crm_sales_loads
