-- People: customer ids connected by look-alike pairs, with the newest record and all orders.
WITH RECURSIVE pairs AS MATERIALIZED (SELECT customer_id_a AS a, customer_id_b AS b FROM $duplicate_customer_candidates),
ids AS MATERIALIZED (SELECT * FROM $silver_customers),
reach(id, other) AS (
  SELECT cst_id, cst_id FROM ids
  UNION
  SELECT r.id, CASE WHEN p.a = r.other THEN p.b ELSE p.a END
  FROM reach r JOIN pairs p ON r.other IN (p.a, p.b)),
person AS MATERIALIZED (SELECT id, min(other) AS person_id FROM reach GROUP BY id),
bought AS (
  SELECT person_id, count(DISTINCT sls_ord_nm) AS orders, sum(sls_sales) AS sales,
         min(coalesce(sls_order_dt, sls_ship_dt)) AS d1, max(coalesce(sls_order_dt, sls_ship_dt)) AS d2
  FROM $silver_sales JOIN person ON id = sls_cust_id GROUP BY person_id),
newest AS (
  SELECT person_id, list(id ORDER BY id) AS customer_ids,
         first(struct_pack(k := cst_key, f := cst_firstname, l := cst_lastname)
               ORDER BY cst_create_date DESC NULLS FIRST, id) AS r
  FROM person JOIN ids ON id = cst_id GROUP BY person_id)
SELECT person_id, customer_ids, r.k AS customer_number, r.f AS first_name, r.l AS last_name,
       coalesce(orders, 0) AS total_orders, CAST(sales AS BIGINT) AS total_sales, d2 AS last_order_date,
       CASE WHEN datesub('month', d1, d2) >= 12 AND sales IS NOT NULL
            THEN if(sales > 5000, 'VIP', 'Regular') ELSE 'New' END AS customer_segment
FROM newest LEFT JOIN bought USING (person_id)
