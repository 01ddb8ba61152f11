-- Current products per cost band.
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 501 AND 1000 THEN '501-1000' WHEN cost > 1000 THEN 'Above 1000' END
         AS cost_band,
       count(*) AS products
FROM $dim_products GROUP BY 1
