-- uses: extract_positions
SELECT tour_key,
       CASE WHEN positions IS NULL THEN 'unused'
            WHEN lookup_rows IS NULL OR tour_key = '' THEN 'missing'
            WHEN lookup_rows > 1 THEN 'conflict'
            WHEN category IS NULL THEN 'no_category'
            ELSE 'matched' END AS state,
       coalesce(positions, 0) AS positions, coalesce(lookup_rows, 0) AS lookup_rows
FROM (SELECT tour[:2] AS tour_key, count(*) AS positions FROM extract_positions GROUP BY ALL)
FULL JOIN (
    SELECT tour_key, count(*) AS lookup_rows, max(tour_category) AS category
    FROM (SELECT DISTINCT * FROM tour_lookup WHERE tour_key IS NOT NULL)
    GROUP BY ALL
) USING (tour_key)
