-- uses: enrich_positions
WITH grouped AS (SELECT struct_pack(pick_date, area) AS key, * FROM enrich_positions)
SELECT * FROM {{kpis_of_groups}}
