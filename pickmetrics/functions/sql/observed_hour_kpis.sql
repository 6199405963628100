-- uses: enrich_positions
WITH detail AS (SELECT * FROM enrich_positions)
SELECT * FROM {{rounded_hours_of_detail}}
