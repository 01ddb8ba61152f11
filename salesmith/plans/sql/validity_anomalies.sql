-- Per raw product key: versions, reversed and open raw ranges, missing starts, sharing prefixes.
WITH k AS (
  SELECT prd_key, count(*) AS versions,
         count(*) FILTER (WHERE prd_end_dt < prd_start_dt) AS end_before_start,
         count(*) FILTER (WHERE prd_end_dt IS NULL) AS open_in_raw,
         count(*) FILTER (WHERE prd_start_dt IS NULL) AS null_starts,
         substr(prd_key, 7) AS num
  FROM crm_prd_info GROUP BY prd_key),
s AS (SELECT num, count(*) AS prefixes FROM k WHERE prd_key IS NOT NULL GROUP BY num)
SELECT k.prd_key, k.versions, k.end_before_start, k.open_in_raw, k.null_starts,
       CAST(coalesce(s.prefixes, 1) AS BIGINT) AS prefixes
FROM k LEFT JOIN s ON s.num = k.num
