-- Per clean customer: matching ERP demographic and location records, classified.
WITH d AS (SELECT cid, count(*) AS n FROM $silver_demographics GROUP BY cid),
l AS (SELECT cid, count(*) AS n FROM $silver_locations GROUP BY cid)
SELECT c.cst_id, c.cst_key, coalesce(d.n, 0) AS demographic_rows, coalesce(l.n, 0) AS location_rows,
       CASE WHEN coalesce(d.n, 0) = 0 OR coalesce(l.n, 0) = 0 THEN 'missing'
            WHEN d.n > 1 OR l.n > 1 THEN 'ambiguous' ELSE 'matched' END AS status
FROM $silver_customers c LEFT JOIN d ON d.cid = c.cst_key LEFT JOIN l ON l.cid = c.cst_key
