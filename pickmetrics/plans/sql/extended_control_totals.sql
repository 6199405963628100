-- uses: enrich_positions, backfilled_summary, backfilled_hours, hour_totals, area_totals
-- uses: history_after_daily_run
WITH figures (report_table, value) AS (
    SELECT 'detail', line_volume FROM enrich_positions WHERE pick_date = '2024-03-05'
    UNION ALL
    SELECT 'summary', value FROM backfilled_summary WHERE pick_date = '2024-03-05'
    UNION ALL
    SELECT 'hourly', volume_per_position FROM backfilled_hours WHERE pick_date = '2024-03-05'
    UNION ALL
    SELECT 'hour_totals', volume FROM hour_totals WHERE pick_date = '2024-03-05'
    UNION ALL
    SELECT 'area_totals', picks FROM area_totals WHERE pick_date = '2024-03-05'
    UNION ALL
    SELECT 'history', volume_per_position FROM history_after_daily_run
    UNION ALL
    SELECT 'history_overview', avg(volume_per_position) FILTER (isfinite(volume_per_position))
    FROM history_after_daily_run
    WHERE pick_date IS NOT NULL AND segment IS NOT NULL
    GROUP BY pick_date, segment
), names AS (
    SELECT unnest(['detail', 'summary', 'hourly', 'hour_totals', 'area_totals', 'history',
                   'history_overview']) AS report_table
)
SELECT names.report_table, count(figures.report_table) AS row_count,
       coalesce(sum(value) FILTER (isfinite(value)), 0) AS control_total
FROM names LEFT JOIN figures USING (report_table)
GROUP BY ALL
