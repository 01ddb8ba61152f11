-- Each product's yearly sales against its own average and its previous year present.
WITH yearly AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
         CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
  FROM $fact_sales f JOIN $dim_products p ON p.product_key = f.product_key
  WHERE f.order_date IS NOT NULL AND f.product_key IS NOT NULL
  GROUP BY 1, 2),
w AS (
  SELECT *, avg(current_sales) OVER (PARTITION BY product_name) AS avg_sales,
         lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
  FROM yearly)
SELECT order_year, product_name, current_sales, CAST(avg_sales AS DOUBLE) AS avg_sales,
       CAST(current_sales - avg_sales AS DOUBLE) AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg'
            WHEN current_sales - avg_sales < 0 THEN 'Below Avg'
            WHEN current_sales - avg_sales = 0 THEN 'Avg' END AS avg_change,
       py_sales,
       CAST(current_sales - py_sales AS BIGINT) AS diff_py,
       CASE WHEN current_sales - py_sales > 0 THEN 'Increase'
            WHEN current_sales - py_sales < 0 THEN 'Decrease'
            WHEN current_sales - py_sales = 0 THEN 'No Change' END AS py_change
FROM w
