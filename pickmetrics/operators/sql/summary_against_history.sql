-- Rule: each row of the table `summary` with its baselines from the table `history`.
WITH daily AS (
    SELECT pick_date AS day, segment, metric, avg(value) FILTER (isfinite(value)) AS stored
    FROM history UNPIVOT (value FOR metric IN (COLUMNS('_per_|utilization|_share')))
    GROUP BY ALL
), baselines AS (
    SELECT pick_date, segment, metric, value,
           max(stored) FILTER (day = pick_date - 1) AS prior_day,
           avg(stored) FILTER (day >= date_trunc('month', pick_date) AND day < pick_date) AS month,
           avg(stored) FILTER (year(day) = year(pick_date) AND day < pick_date) AS year,
           avg(stored) FILTER (year(day) = year(pick_date) - 1
                               AND day <= pick_date - INTERVAL 1 YEAR) AS prior_year
    FROM summary LEFT JOIN daily USING (segment, metric)
    GROUP BY ALL
)
SELECT pick_date, segment, metric, value,
       prior_day, value / nullif(prior_day, 0) - 1 AS prior_day_change,
       month AS month_to_date, value / nullif(month, 0) - 1 AS month_to_date_change,
       year AS year_to_date, value / nullif(year, 0) - 1 AS year_to_date_change,
       prior_year AS prior_year_to_date,
       value / nullif(prior_year, 0) - 1 AS prior_year_to_date_change
FROM baselines
