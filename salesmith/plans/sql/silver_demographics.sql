-- ERP demographics: NAS prefix removed, future births dropped, gender decoded.
SELECT CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= DATE '$as_of' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'n/a' END AS gen,
       TIMESTAMP '$load_time' AS dwh_create_date
FROM erp_cust_az12
