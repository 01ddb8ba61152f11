-- Category extract copied unchanged with the load stamp.
SELECT id, cat, subcat, maintenance, TIMESTAMP '$load_time' AS dwh_create_date
FROM erp_px_cat_g1v2
