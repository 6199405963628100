-- uses: history_baselines
SELECT pick_date, segment, metric, prior_day FROM history_baselines
