-- Fact lines with an unknown customer, product or both.
SELECT CASE WHEN customer_key IS NULL AND product_key IS NOT NULL THEN 'customer'
            WHEN product_key IS NULL AND customer_key IS NOT NULL THEN 'product'
            ELSE 'both' END AS reason,
       count(*) AS rows, count(DISTINCT order_number) AS orders,
       CAST(sum(sales_amount) AS BIGINT) AS sales, CAST(sum(quantity) AS BIGINT) AS quantity
FROM $fact_sales WHERE customer_key IS NULL OR product_key IS NULL GROUP BY 1
