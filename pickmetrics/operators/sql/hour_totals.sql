-- uses: enrich_positions
SELECT pick_date, pick_hour, count(*) AS positions, coalesce(sum(quantity), 0) AS quantity,
       coalesce(sum(line_volume), 0) AS volume, count(DISTINCT container_id) AS containers,
       count(DISTINCT order_id) AS orders
FROM enrich_positions
WHERE pick_hour IS NOT NULL
GROUP BY ALL
