-- Customer dimension rows by country, gender and age group.
SELECT country, gender,
       CASE WHEN a < 20 THEN 'Under 20' WHEN a BETWEEN 20 AND 29 THEN '20-29'
            WHEN a BETWEEN 30 AND 39 THEN '30-39' WHEN a BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and above' END AS age_group,
       count(*) AS customers
FROM (SELECT *, date_part('year', age(DATE '$as_of', birth_date)) AS a FROM $dim_customers) d
GROUP BY 1, 2, 3
