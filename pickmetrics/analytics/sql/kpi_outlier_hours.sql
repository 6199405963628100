-- uses: current_history
SELECT history_id, metric, value, count(*) OVER earlier AS baseline_count,
       avg(value) OVER earlier AS baseline_mean, stddev_samp(value) OVER earlier AS baseline_sd
FROM current_history
UNPIVOT (value FOR metric IN (COLUMNS('_per_|utilization|_share')))
WHERE pick_date IS NOT NULL AND segment IS NOT NULL AND hour_from IS NOT NULL AND isfinite(value)
WINDOW earlier AS (PARTITION BY segment, hour_from, metric ORDER BY pick_date
                   RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY baseline_count >= 5 AND baseline_sd > 1e-6 AND abs(value - baseline_mean) > 3 * baseline_sd
