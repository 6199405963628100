SELECT booked_day, verdict, count(*) AS pick_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY booked_day) AS day_share
FROM (
    SELECT booked_at::DATE AS booked_day,
           CASE WHEN company IS DISTINCT FROM '002' THEN 'company'
                WHEN group_code IS DISTINCT FROM '999' THEN 'group'
                WHEN site IS DISTINCT FROM 'GSL' THEN 'site'
                WHEN area IS NULL OR starts_with(area, 'V') THEN 'area'
                WHEN status IS DISTINCT FROM 'OK' THEN 'status'
                WHEN date_packed IS NULL OR date_packed <= 0 THEN 'no_date'
                WHEN length(date_packed::VARCHAR) <> 8
                     OR try_strptime(date_packed::VARCHAR, '%Y%m%d') IS NULL THEN 'bad_date'
                ELSE 'accepted' END AS verdict
    FROM pick_history
)
GROUP BY booked_day, verdict
