-- uses: position_minutes
SELECT pick_date, pick_list_id, count(*) AS positions, coalesce(sum(picks), 0) AS picks,
       coalesce(sum(line_volume), 0) AS volume,
       count(DISTINCT nullif(container_id, '')) AS containers,
       count(DISTINCT (area, rack)) AS racks, min(minute) AS first_minute,
       max(minute) - min(minute) + 1 AS minutes
FROM position_minutes
WHERE pick_list_id <> ''
GROUP BY ALL
