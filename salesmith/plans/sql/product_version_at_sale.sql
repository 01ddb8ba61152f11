-- Each clean line with the product version valid on its order date.
WITH pairs AS (
  SELECT DISTINCT sls_prd_key, sls_order_dt FROM $silver_sales
  WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL),
m AS (
  SELECT p.sls_prd_key, p.sls_order_dt, v.prd_id, v.cat_id, v.prd_cost AS version_cost,
         v.prd_start_dt AS version_start,
         row_number() OVER (PARTITION BY p.sls_prd_key, p.sls_order_dt
                            ORDER BY v.prd_start_dt DESC NULLS LAST, v.prd_id ASC NULLS LAST,
                                     v.cat_id ASC NULLS LAST) AS rn
  FROM pairs p JOIN $silver_products v
    ON v.prd_key = p.sls_prd_key AND CAST(v.prd_start_dt AS DATE) <= p.sls_order_dt
   AND (v.prd_end_dt IS NULL OR CAST(v.prd_end_dt AS DATE) >= p.sls_order_dt))
SELECT s.sls_ord_nm AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       s.sls_quantity AS quantity, s.sls_sales AS sales_amount, s.sls_price AS price,
       b.prd_id, b.cat_id, b.version_cost, b.version_start
FROM $silver_sales s
LEFT JOIN (SELECT * FROM m WHERE rn = 1) b
  ON b.sls_prd_key = s.sls_prd_key AND b.sls_order_dt = s.sls_order_dt
