-- Customer ids on more than one raw record, and the missing id, with row counts.
SELECT cst_id, count(*) AS rows FROM crm_cust_info GROUP BY cst_id
HAVING count(*) > 1 OR cst_id IS NULL
