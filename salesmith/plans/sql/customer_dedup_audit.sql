-- Per customer id sent more than once: records, distinct records, kept and latest dates.
SELECT cst_id, count(*) AS raw_rows,
       count(DISTINCT (cst_id, cst_key, cst_firstname, cst_lastname, cst_marital, cst_gndr,
                       cst_create_date)) AS distinct_rows,
       CASE WHEN count(cst_create_date) = count(*) THEN max(cst_create_date) END AS kept_create_date,
       max(cst_create_date) AS latest_dated,
       count(cst_create_date) < count(*) AND count(cst_create_date) > 0 AS undated_won
FROM crm_cust_info WHERE cst_id IS NOT NULL
GROUP BY cst_id HAVING count(*) >= 2
