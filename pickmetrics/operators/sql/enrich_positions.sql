-- uses: segment_positions
WITH positions AS (SELECT * FROM segment_positions WHERE site = 'GSL')
SELECT * FROM {{detail_of_positions}}
