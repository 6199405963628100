-- uses: daily_summary, hourly_kpis
SELECT pick_date, metric, value AS day_value, hourly_mean, hours,
       value / nullif(hourly_mean, 0) AS ratio
FROM daily_summary
JOIN (
    SELECT pick_date, metric, avg(value) AS hourly_mean, count(value) AS hours
    FROM hourly_kpis
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('_per_|utilization|_share')))
    GROUP BY ALL
) USING (pick_date, metric)
