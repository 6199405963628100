-- uses: enrich_positions
SELECT pick_month, stop_id, count(*) AS positions,
       count(*) / sum(count(*)) OVER (PARTITION BY pick_month) AS month_share,
       count(DISTINCT pick_date) AS days, count(DISTINCT (pick_date, stop_list_key)) AS pick_lists,
       avg(line_volume) AS volume_per_position, avg(picks) AS picks_per_position,
       avg(unpacked::DOUBLE) AS unpacked_share
FROM (SELECT *, date_trunc('month', pick_date)::DATE AS pick_month FROM enrich_positions)
GROUP BY pick_month, stop_id
