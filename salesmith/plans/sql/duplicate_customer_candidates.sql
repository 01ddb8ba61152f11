-- Pairs of customer ids with the same birth date and the same white-space-trimmed, lower-cased names.
WITH b AS (
  SELECT DISTINCT customer_id, birth_date,
         lower(regexp_replace(first_name, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS first_name,
         lower(regexp_replace(last_name, '^[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{000B}\f\r \x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS last_name
  FROM $dim_customers
  WHERE customer_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
    AND birth_date IS NOT NULL)
SELECT DISTINCT a.customer_id AS customer_id_a, b2.customer_id AS customer_id_b, a.birth_date,
       a.first_name, a.last_name
FROM b a JOIN b b2
  ON a.birth_date = b2.birth_date AND a.first_name = b2.first_name AND a.last_name = b2.last_name
 AND a.customer_id < b2.customer_id
