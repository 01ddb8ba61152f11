-- Three months ahead per category from a least-squares line over monthly sales (missing months 0).
WITH f AS (
  SELECT f.order_date, coalesce(f.sales_amount, 0) AS y, p.category
  FROM $fact_sales f LEFT JOIN $dim_products p ON p.product_key = f.product_key
  WHERE f.order_date IS NOT NULL),
b AS (
  SELECT CAST(date_trunc('month', min(order_date)) AS DATE) AS m0,
         (year(max(order_date)) - year(min(order_date))) * 12
           + month(max(order_date)) - month(min(order_date)) + 1 AS n
  FROM f),
s AS (
  SELECT f.category, CAST(sum(f.y) AS DOUBLE) AS sy,
         CAST(sum((12 * (year(f.order_date) - year(b.m0)) + month(f.order_date) - month(b.m0)) * f.y)
              AS DOUBLE) AS sty
  FROM f, b GROUP BY f.category),
fit AS (
  SELECT s.category, b.m0, b.n, s.sy,
         CASE WHEN b.n = 1 THEN 0.0
              ELSE (b.n * s.sty - (b.n * (b.n - 1) / 2.0) * s.sy)
                   / (b.n * ((b.n - 1) * b.n * (2 * b.n - 1) / 6.0)
                      - (b.n * (b.n - 1) / 2.0) * (b.n * (b.n - 1) / 2.0)) END AS slope
  FROM s, b)
SELECT category, CAST(m0 + to_months(CAST(n - 1 + h AS INTEGER)) AS DATE) AS forecast_month,
       (sy - slope * (n * (n - 1) / 2.0)) / n + slope * (n - 1 + h) AS forecast
FROM fit, (SELECT unnest([1, 2, 3]) AS h) steps
