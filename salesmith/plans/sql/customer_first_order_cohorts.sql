-- Cohorts by first order month and the customers of each cohort active in each later month.
WITH m AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS om
  FROM $fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_key, min(om) AS cohort_month FROM m GROUP BY customer_key),
a AS (
  SELECT c.cohort_month,
         CAST(12 * (year(m.om) - year(c.cohort_month)) + month(m.om) - month(c.cohort_month) AS INTEGER)
           AS months_since,
         count(DISTINCT m.customer_key) AS active_customers
  FROM m JOIN c USING (customer_key) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT a.cohort_month, a.months_since, a.active_customers, s.cohort_size,
       a.active_customers / s.cohort_size AS retention
FROM a JOIN s USING (cohort_month)
