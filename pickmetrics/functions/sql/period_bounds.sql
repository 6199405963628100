SELECT DISTINCT pick_date, segment, pick_date - 1 AS prior_day,
       date_trunc('month', pick_date)::DATE AS month_start,
       make_date(year(pick_date), 1, 1) AS year_start,
       make_date(year(pick_date) - 1, 1, 1) AS prior_year_start,
       (pick_date - INTERVAL 1 YEAR)::DATE AS prior_year_day
FROM kpi_history
WHERE pick_date IS NOT NULL AND segment IS NOT NULL
