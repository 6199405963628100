-- uses: history_baselines
SELECT pick_date, segment, metric, value, prior_day, value / nullif(prior_day, 0) - 1 AS change
FROM history_baselines
