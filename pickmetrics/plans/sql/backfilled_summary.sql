-- uses: daily_summary, backfilled_days
SELECT pick_date, segment, metric,
       CASE metric WHEN 'positions' THEN coalesce(value, 0) ELSE value END AS value
FROM (
    SELECT *,
           unnest(['positions', 'volume_per_position', 'picks_per_position',
                   'positions_per_container', 'positions_per_stop', 'volume_per_container',
                   'utilization', 'unpacked_share']) AS metric
    FROM backfilled_days
)
LEFT JOIN daily_summary USING (pick_date, segment, metric)
