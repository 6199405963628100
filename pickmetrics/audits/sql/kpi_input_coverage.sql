-- uses: enrich_positions
SELECT pick_date, count(*) AS positions,
       count(*) - count(line_volume) AS no_volume, count(*) - count(picks) AS no_picks,
       count(*) - count(unpacked) AS no_unpacked, count(*) - count(tour_category) AS no_category,
       count(*) FILTER (container_id = '') AS no_container,
       count(*) FILTER (pick_list_id = '') AS no_list, count(*) FILTER (stop_id = '') AS no_stop,
       count(*) - count(*) FILTER (pick_hour <= 22) AS outside_hours,
       count(*) FILTER (line_volume IS NOT NULL AND picks IS NOT NULL AND unpacked IS NOT NULL
                        AND tour_category IS NOT NULL AND pick_hour <= 22
                        AND '' NOT IN (container_id, pick_list_id, stop_id)) AS complete
FROM enrich_positions
GROUP BY pick_date
