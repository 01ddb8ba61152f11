-- Per month: first-time buyers against buyers seen in an earlier month.
WITH m AS (
  SELECT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
         sum(sales_amount) AS sales
  FROM $fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_key, min(order_month) AS first_month FROM m GROUP BY customer_key)
SELECT order_month,
       count(*) FILTER (WHERE order_month = first_month) AS new_customers,
       count(*) FILTER (WHERE order_month > first_month) AS returning_customers,
       CAST(sum(sales) FILTER (WHERE order_month = first_month) AS BIGINT) AS new_sales,
       CAST(sum(sales) FILTER (WHERE order_month > first_month) AS BIGINT) AS returning_sales
FROM m JOIN f USING (customer_key) GROUP BY order_month
