-- ERP locations: separators removed from customer numbers, countries normalized case-sensitively.
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
            WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END AS cntry,
       TIMESTAMP '$load_time' AS dwh_create_date
FROM erp_loc_a101
