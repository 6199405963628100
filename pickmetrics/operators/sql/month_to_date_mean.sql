-- uses: history_baselines
SELECT pick_date, segment, metric, month_to_date FROM history_baselines
