-- Every raw product version with the end date the load rebuilds for it.
SELECT prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt,
       CAST(lead(prd_start_dt) OVER (
              PARTITION BY prd_key
              ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST, prd_nm ASC NULLS LAST,
                       prd_cost ASC NULLS LAST, prd_line ASC NULLS LAST, prd_end_dt ASC NULLS LAST)
            AS DATE) - 1 AS new_prd_end_date
FROM crm_prd_info
