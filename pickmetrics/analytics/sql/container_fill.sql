-- uses: enrich_positions
SELECT pick_date, container_id, count(*) AS positions,
       count(*) - count(line_volume) AS unknown_positions, count(DISTINCT order_id) AS orders,
       sum(line_volume) AS volume, sum(line_volume) / 62.5 AS utilization
FROM enrich_positions
GROUP BY ALL
