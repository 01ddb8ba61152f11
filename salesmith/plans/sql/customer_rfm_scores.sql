-- Recency, frequency and monetary scores from the share of customers with a strictly better value.
WITH m AS (
  SELECT customer_key,
         CAST(datediff('day', max(order_date), DATE '$as_of') AS INTEGER) AS recency_days,
         count(DISTINCT order_number) AS frequency,
         CAST(sum(sales_amount) AS BIGINT) AS monetary
  FROM $fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key)
SELECT customer_key, recency_days, frequency, monetary,
       CASE WHEN recency_days IS NOT NULL THEN CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC NULLS LAST) - 1)
            / count(recency_days) OVER ()) AS INTEGER) END AS r_score,
       CASE WHEN frequency IS NOT NULL THEN CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC NULLS LAST) - 1)
            / count(frequency) OVER ()) AS INTEGER) END AS f_score,
       CASE WHEN monetary IS NOT NULL THEN CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC NULLS LAST) - 1)
            / count(monetary) OVER ()) AS INTEGER) END AS m_score
FROM m
