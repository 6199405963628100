SELECT *
FROM (SELECT DISTINCT * FROM tour_lookup WHERE tour_key <> '')
QUALIFY count(*) OVER (PARTITION BY tour_key) = 1
