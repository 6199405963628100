-- uses: enrich_positions
SELECT isodow(pick_date)::INTEGER AS weekday, pick_hour, count(*) AS days,
       avg(positions) AS mean_positions, avg(picks) AS mean_picks,
       list_sort(list(positions))[(count(*) * 9 + 9) // 10] AS p90_positions,
       max(positions) AS max_positions
FROM (
    SELECT pick_date, pick_hour, count(segment) AS positions, coalesce(sum(picks), 0) AS picks
    FROM (
        SELECT pick_date, unnest(range(24))::INTEGER AS pick_hour
        FROM (SELECT DISTINCT pick_date FROM enrich_positions)
    )
    LEFT JOIN enrich_positions USING (pick_date, pick_hour)
    GROUP BY ALL
)
GROUP BY weekday, pick_hour
