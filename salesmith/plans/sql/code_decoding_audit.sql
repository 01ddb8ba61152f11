-- Each raw code of the five coded columns with its clean value and row count.
SELECT 'crm_cust_info' AS table_name, 'cst_marital' AS column_name, cst_marital AS raw_value,
       CASE upper(trim(cst_marital, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
         AS clean_value,
       count(*) AS rows
FROM crm_cust_info GROUP BY cst_marital
UNION ALL
SELECT 'crm_cust_info', 'cst_gndr', cst_gndr,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END,
       count(*)
FROM crm_cust_info GROUP BY cst_gndr
UNION ALL
SELECT 'crm_prd_info', 'prd_line', prd_line,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END,
       count(*)
FROM crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'erp_cust_az12', 'gen', gen,
       CASE WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female' ELSE 'n/a' END,
       count(*)
FROM erp_cust_az12 GROUP BY gen
UNION ALL
SELECT 'erp_loc_a101', 'cntry', cntry,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
            WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry, ' ') END,
       count(*)
FROM erp_loc_a101 GROUP BY cntry
