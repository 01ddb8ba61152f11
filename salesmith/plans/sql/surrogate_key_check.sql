-- Rows, distinct keys and key range of both dimensions, and whether keys are exactly 1..N.
WITH k AS (
  SELECT 'customer' AS dimension, customer_key AS k FROM $dim_customers
  UNION ALL SELECT 'product', product_key FROM $dim_products),
g AS (
  SELECT dimension, count(*) AS rows, count(DISTINCT k) AS distinct_keys,
         CAST(min(k) AS BIGINT) AS min_key, CAST(max(k) AS BIGINT) AS max_key
  FROM k GROUP BY dimension)
SELECT dimension, rows, distinct_keys, min_key, max_key,
       rows = 0 OR (distinct_keys = rows AND min_key = 1 AND max_key = rows) AS gapless
FROM g
