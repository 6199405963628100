-- uses: enrich_positions
SELECT * EXCLUDE (meters), positions / meters AS positions_per_meter,
       picks / meters AS picks_per_meter
FROM (
    SELECT pick_date, tour[:2] AS tour_key, tour_category, shelf_meters, count(*) AS positions,
           count(DISTINCT stop_id) AS stops, coalesce(sum(picks), 0) AS picks,
           coalesce(sum(line_volume), 0) AS volume,
           CASE WHEN isfinite(shelf_meters) AND shelf_meters > 0 THEN shelf_meters END AS meters
    FROM enrich_positions
    GROUP BY ALL
)
