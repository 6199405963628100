-- uses: report_calendar, site_detail
WITH paired AS (
    SELECT run_id, runs.segment, report_day, container_id, line_volume,
           first_booked <= started_at AS is_seen
    FROM report_runs AS runs
    JOIN report_calendar USING (run_id)
    LEFT JOIN site_detail ON site_detail.segment = runs.segment AND pick_date = report_day
)
SELECT run_id, segment, report_day,
       count(*) FILTER (is_seen) AS positions_seen,
       count(*) FILTER (NOT is_seen) AS positions_missed,
       avg(line_volume) FILTER (is_seen) AS volume_per_position,
       sum(line_volume) FILTER (is_seen)
           / count(DISTINCT container_id) FILTER (is_seen AND line_volume IS NOT NULL)
           / 62.5 AS utilization
FROM paired
GROUP BY ALL
