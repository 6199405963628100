-- uses: enrich_positions
SELECT grouping(pick_month, area, tour_category)::INTEGER AS total_mask,
       pick_month, area, tour_category, count(*) AS positions,
       avg(line_volume) AS volume_per_position, avg(picks) AS picks_per_position,
       count(*) / count(DISTINCT (pick_date, container_id)) AS positions_per_container,
       count(*) / count(DISTINCT (pick_date, stop_id)) AS positions_per_stop,
       sum(line_volume) / count(DISTINCT (pick_date, container_id)) FILTER (line_volume IS NOT NULL)
           AS volume_per_container,
       volume_per_container / 62.5 AS utilization, avg(unpacked::DOUBLE) AS unpacked_share
FROM (SELECT *, date_trunc('month', pick_date)::DATE AS pick_month FROM enrich_positions)
GROUP BY CUBE (pick_month, area, tour_category)
HAVING count(*) > 0
