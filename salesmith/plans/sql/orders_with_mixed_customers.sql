-- Order numbers whose raw lines name more than one customer id.
SELECT sls_ord_nm AS order_number, count(*) AS lines, count(DISTINCT sls_cust_id) AS customers,
       list_sort(list(DISTINCT sls_cust_id) FILTER (WHERE sls_cust_id IS NOT NULL)) AS customer_ids,
       count(*) FILTER (WHERE sls_cust_id IS NULL) AS lines_without_customer
FROM crm_sales_details WHERE sls_ord_nm IS NOT NULL
GROUP BY sls_ord_nm HAVING count(DISTINCT sls_cust_id) > 1
