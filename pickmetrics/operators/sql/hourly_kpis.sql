-- uses: enrich_positions
WITH detail AS (SELECT * FROM enrich_positions),
     days AS (SELECT DISTINCT pick_date, segment FROM detail)
SELECT * FROM {{matrix_of_detail}}
