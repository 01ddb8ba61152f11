-- Every state of a customer's record as a dated version.
WITH d AS (
  SELECT *, row_number() OVER (
           PARTITION BY cst_id, cst_create_date
           ORDER BY cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
                    cst_marital ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL),
c AS (
  SELECT cst_id, cst_create_date AS day, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE 'n/a' END AS cst_gndr
  FROM d WHERE rn = 1),
b AS (
  SELECT *, row_number() OVER w AS nr,
         lag((cst_key, cst_firstname, cst_lastname, cst_marital, cst_gndr)) OVER w AS before
  FROM c WINDOW w AS (PARTITION BY cst_id ORDER BY day ASC NULLS LAST)),
v AS (
  SELECT * FROM b
  WHERE nr = 1 OR before IS DISTINCT FROM (cst_key, cst_firstname, cst_lastname, cst_marital, cst_gndr))
SELECT cst_id, CAST(row_number() OVER w AS INTEGER) AS version, cst_key, cst_firstname, cst_lastname,
       cst_marital, cst_gndr, day AS valid_from,
       CAST(lead(day) OVER w - INTERVAL 1 DAY AS DATE) AS valid_to,
       lead(nr) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY cst_id ORDER BY day ASC NULLS LAST)
