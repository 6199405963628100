-- uses: daily_values
WITH months AS (
    SELECT date_trunc('month', pick_date)::DATE AS pick_month, segment, metric, count(*) AS days,
           avg(value) AS month_value
    FROM daily_values
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       1 + (SELECT count(*) FROM months AS rival
            WHERE rival.pick_month = own.pick_month AND rival.metric = own.metric
              AND rival.month_value - own.month_value > 1e-9) AS segment_rank,
       (SELECT earlier.month_value FROM months AS earlier
        WHERE earlier.pick_month = own.pick_month - INTERVAL 1 YEAR
          AND earlier.segment = own.segment AND earlier.metric = own.metric) AS prior_year_value
FROM months AS own
