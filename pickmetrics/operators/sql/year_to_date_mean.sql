-- uses: history_baselines
SELECT pick_date, segment, metric, year_to_date FROM history_baselines
