-- uses: accepted_picks
WITH routes AS (
    SELECT pick_date, pick_list_id, area, list_sort(list(DISTINCT rack)) AS route
    FROM accepted_picks
    WHERE pick_list_id <> '' AND area <> '' AND rack <> ''
    GROUP BY ALL
), legs AS (
    SELECT pick_date, pick_list_id, area, len(route) AS racks,
           unnest(['DOOR'] || route) AS from_rack, unnest(route || ['DOOR']) AS to_rack
    FROM routes
), usable AS (
    SELECT * FROM rack_distances WHERE isfinite(meters) AND meters >= 0
)
SELECT pick_date, pick_list_id, area, racks, count(*) FILTER (way IS NULL) AS guessed_legs,
       sum(coalesce(way, longest, 0)) AS meters
FROM legs
LEFT JOIN (SELECT area, from_rack, to_rack, min(meters) AS way FROM usable GROUP BY ALL)
    USING (area, from_rack, to_rack)
LEFT JOIN (SELECT area, max(meters) AS longest FROM usable GROUP BY ALL) USING (area)
GROUP BY ALL
