-- The pick line, packed time and booking time of each accepted pick of any site.
SELECT try_strptime(date_packed::VARCHAR, '%Y%m%d')::DATE AS pick_date,
       clock[1:2]::INTEGER AS pick_hour, clock[3:4] AS pick_minute,
       site, area, rack, bin, level_code, article_id,
       CASE WHEN isfinite(quantity) THEN quantity END AS quantity,
       container_id, pick_list_id, package_id, stop_id, order_id, tour, time_packed, booked_at
FROM (
    SELECT *,
           CASE WHEN time_packed BETWEEN 0 AND 999999 THEN printf('%06d', time_packed) END AS clock
    FROM pick_history
)
WHERE company = '002' AND group_code = '999' AND site IS NOT NULL AND status = 'OK'
  AND NOT starts_with(area, 'V')
  AND date_packed BETWEEN 10000000 AND 99999999 AND pick_date IS NOT NULL
