SELECT *
FROM (SELECT *, try_strptime(date_packed::VARCHAR, '%Y%m%d')::DATE AS pick_date FROM pick_history)
WHERE company = '002' AND group_code = '999' AND site = 'GSL' AND status = 'OK'
  AND NOT starts_with(area, 'V')
  AND date_packed BETWEEN 10000000 AND 99999999 AND pick_date IS NOT NULL
