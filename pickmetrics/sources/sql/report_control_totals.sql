-- uses: enrich_positions, backfilled_summary, backfilled_hours, current_history
WITH summary AS (SELECT * FROM backfilled_summary WHERE pick_date = '2024-03-05'),
     history AS (SELECT * FROM current_history)
SELECT 'detail' AS report_table, count(*) AS row_count,
       coalesce(sum(line_volume), 0) AS control_total
FROM enrich_positions
WHERE pick_date = '2024-03-05'
UNION ALL
SELECT 'summary', count(*), coalesce(sum(value), 0) FROM summary
UNION ALL
SELECT 'hourly', count(*), coalesce(sum(volume_per_position), 0)
FROM backfilled_hours
WHERE pick_date = '2024-03-05'
UNION ALL
SELECT 'comparison', count(*), coalesce(sum(year_to_date), 0) FROM {{comparison_of_summary}}
