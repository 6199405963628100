-- Rule: 23 hourly rows for each row of the table `days`, from the table `detail`.
SELECT concat_ws('_', pick_date, segment, pick_hour, pick_hour + 1) AS history_id,
       pick_date, segment, pick_hour AS hour_from, pick_hour + 1 AS hour_to,
       COLUMNS('_per_|utilization|_share')
FROM (SELECT pick_date, segment, unnest(range(23))::INTEGER AS pick_hour FROM days)
LEFT JOIN {{rounded_hours_of_detail}} USING (pick_date, segment, pick_hour)
