-- uses: enrich_positions
SELECT pick_date, area, count(*) AS positions, coalesce(sum(quantity), 0) AS quantity,
       coalesce(sum(picks), 0) AS picks, coalesce(sum(line_volume), 0) AS volume
FROM enrich_positions
GROUP BY ALL
