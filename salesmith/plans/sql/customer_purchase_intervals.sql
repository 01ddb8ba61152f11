-- Per customer key: purchase days, first and last dates, average and largest gap in days.
WITH d AS (
  SELECT DISTINCT customer_key, order_date FROM $fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
g AS (
  SELECT customer_key, order_date,
         datediff('day', lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date),
                  order_date) AS gap
  FROM d)
SELECT customer_key, count(*) AS purchase_days, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date,
       CASE WHEN count(*) > 1 THEN datediff('day', min(order_date), max(order_date)) / (count(*) - 1) END
         AS avg_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_key
