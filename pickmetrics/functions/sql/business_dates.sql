SELECT run_id, started_at::DATE AS run_date,
       run_date - CASE isodow(run_date) WHEN 1 THEN 3 ELSE 1 END AS business_date
FROM report_runs
