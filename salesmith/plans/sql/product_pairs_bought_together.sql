-- Product pairs in at least ten common baskets, with support, confidence and lift.
WITH b AS (
  SELECT DISTINCT sls_ord_nm, sls_prd_key FROM $silver_sales
  WHERE sls_ord_nm IS NOT NULL AND sls_prd_key IS NOT NULL),
total AS (SELECT count(DISTINCT sls_ord_nm) AS n FROM b),
single AS (SELECT sls_prd_key, count(*) AS n FROM b GROUP BY sls_prd_key),
pairs AS (
  SELECT x.sls_prd_key AS product_a, y.sls_prd_key AS product_b, count(*) AS orders
  FROM b x JOIN b y ON x.sls_ord_nm = y.sls_ord_nm AND x.sls_prd_key < y.sls_prd_key
  GROUP BY 1, 2 HAVING count(*) >= 10)
SELECT p.product_a, p.product_b, p.orders, p.orders / t.n AS support,
       p.orders / sa.n AS confidence_ab, p.orders / sb.n AS confidence_ba,
       (p.orders / t.n) / ((sa.n / t.n) * (sb.n / t.n)) AS lift
FROM pairs p, total t, single sa, single sb
WHERE sa.sls_prd_key = p.product_a AND sb.sls_prd_key = p.product_b
