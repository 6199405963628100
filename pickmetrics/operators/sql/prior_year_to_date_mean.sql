-- uses: history_baselines
SELECT pick_date, segment, metric, prior_year_to_date FROM history_baselines
