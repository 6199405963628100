-- uses: backfilled_summary, backfilled_hours, current_history
WITH summary AS (SELECT * FROM backfilled_summary WHERE pick_date = '2024-03-05'),
     hourly AS (SELECT * FROM backfilled_hours WHERE pick_date = '2024-03-05'),
     history AS (SELECT * FROM current_history)
SELECT 'summary' AS report_table, metric AS row_label, 'value' AS column_label, value FROM summary
UNION ALL
SELECT 'hourly', history_id, name, value
FROM hourly
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('_per_|utilization|_share')))
UNION ALL
SELECT 'comparison', metric, name, value
FROM {{comparison_of_summary}}
UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (pick_date, segment, metric))))
