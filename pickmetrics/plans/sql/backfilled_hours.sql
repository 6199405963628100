-- uses: enrich_positions, backfilled_days
WITH detail AS (SELECT * FROM enrich_positions), days AS (SELECT * FROM backfilled_days)
SELECT * FROM {{matrix_of_detail}}
