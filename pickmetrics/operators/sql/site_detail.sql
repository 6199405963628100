-- uses: site_positions
WITH positions AS (SELECT * FROM site_positions)
SELECT * FROM {{detail_of_positions}}
