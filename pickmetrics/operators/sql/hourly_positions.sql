-- uses: enrich_positions
SELECT pick_date, segment, hour_from, hour_from + 1 AS hour_to,
       nullif(count(*) FILTER (pick_hour = hour_from), 0) AS positions
FROM (SELECT pick_date, segment, pick_hour, unnest(range(23))::INTEGER AS hour_from
      FROM enrich_positions)
GROUP BY ALL
