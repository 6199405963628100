-- uses: business_dates
SELECT run_id, coalesce(requested_date, business_date) AS report_day,
       strftime(report_day, '%Y%m%d') AS report_stamp, report_day - 1 AS prior_day,
       date_trunc('month', report_day)::DATE AS month_start,
       make_date(year(report_day), 1, 1) AS year_start,
       make_date(year(report_day) - 1, 1, 1) AS prior_year_start,
       (report_day - INTERVAL 1 YEAR)::DATE AS prior_year_day
FROM report_runs JOIN business_dates USING (run_id)
