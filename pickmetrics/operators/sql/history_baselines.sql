-- uses: daily_values
SELECT own.pick_date, segment, metric, own.value,
       max(other.value) FILTER (other.pick_date = own.pick_date - 1) AS prior_day,
       avg(other.value) FILTER (other.pick_date
           BETWEEN date_trunc('month', own.pick_date) AND own.pick_date) AS month_to_date,
       avg(other.value) FILTER (other.pick_date
           BETWEEN date_trunc('year', own.pick_date) AND own.pick_date) AS year_to_date,
       avg(other.value) FILTER (year(other.pick_date) = year(own.pick_date) - 1
           AND other.pick_date <= own.pick_date - INTERVAL 1 YEAR) AS prior_year_to_date
FROM daily_values AS own JOIN daily_values AS other USING (segment, metric)
WHERE metric IN ('volume_per_position', 'picks_per_position', 'positions_per_stop', 'utilization',
                 'unpacked_share')
GROUP BY ALL
