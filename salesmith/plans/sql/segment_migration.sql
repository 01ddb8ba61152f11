-- Customer keys moving between value segments from each year end to the next.
WITH y AS (
  SELECT customer_key, year(order_date) AS yr, sum(sales_amount) AS ys,
         min(order_date) AS yf, max(order_date) AS yl
  FROM $fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
grid AS (
  SELECT f.customer_key, unnest(range(f.first_year, b.last_year + 1)) AS yr
  FROM (SELECT customer_key, min(yr) AS first_year FROM y GROUP BY customer_key) f,
       (SELECT max(yr) AS last_year FROM y) b),
cum AS (
  SELECT g.customer_key, g.yr,
         sum(y.ys) OVER w AS cs, min(y.yf) OVER w AS cf, max(y.yl) OVER w AS cl
  FROM grid g LEFT JOIN y ON y.customer_key = g.customer_key AND y.yr = g.yr
  WINDOW w AS (PARTITION BY g.customer_key ORDER BY g.yr ROWS UNBOUNDED PRECEDING)),
seg AS (
  SELECT customer_key, yr,
         CASE WHEN date_part('year', age(cl, cf)) * 12 + date_part('month', age(cl, cf)) >= 12
                   AND cs > 5000 THEN 'VIP'
              WHEN date_part('year', age(cl, cf)) * 12 + date_part('month', age(cl, cf)) >= 12
                   AND cs <= 5000 THEN 'Regular'
              ELSE 'New' END AS to_segment
  FROM cum),
mig AS (
  SELECT yr, coalesce(lag(to_segment) OVER (PARTITION BY customer_key ORDER BY yr), 'none')
           AS from_segment, to_segment
  FROM seg)
SELECT CAST(yr AS INTEGER) AS year, from_segment, to_segment, count(*) AS customers
FROM mig GROUP BY 1, 2, 3
