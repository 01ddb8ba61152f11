-- Buying customer keys per value segment (lifespan in completed months and total sales).
WITH per AS (
  SELECT customer_key, sum(sales_amount) AS s,
         date_part('year', age(max(order_date), min(order_date))) * 12
           + date_part('month', age(max(order_date), min(order_date))) AS m
  FROM $fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key)
SELECT CASE WHEN m >= 12 AND s > 5000 THEN 'VIP' WHEN m >= 12 AND s <= 5000 THEN 'Regular'
            ELSE 'New' END AS segment,
       count(*) AS customers
FROM per GROUP BY 1
