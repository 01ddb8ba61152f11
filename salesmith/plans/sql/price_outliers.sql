-- Clean lines priced over three times, or under a third of, their product's median price.
WITH l AS (SELECT * FROM $silver_sales WHERE sls_prd_key IS NOT NULL AND sls_price IS NOT NULL),
h AS (SELECT sls_prd_key, sls_price, count(*) AS n FROM l GROUP BY 1, 2),
c AS (
  SELECT *, sum(n) OVER (PARTITION BY sls_prd_key ORDER BY sls_price) AS cum,
         sum(n) OVER (PARTITION BY sls_prd_key) AS tot
  FROM h),
med AS (
  SELECT sls_prd_key, CAST(min(sls_price) FILTER (WHERE cum * 2 >= tot) AS INTEGER) AS median_price
  FROM c GROUP BY sls_prd_key)
SELECT l.sls_ord_nm AS order_number, l.sls_prd_key AS product_number,
       l.sls_order_dt AS order_date, l.sls_price AS price, med.median_price,
       CASE WHEN med.median_price <> 0 THEN l.sls_price / med.median_price END AS ratio
FROM l JOIN med USING (sls_prd_key)
WHERE l.sls_price > 3 * med.median_price OR l.sls_price * 3 < med.median_price
