SELECT date_packed, count(*) AS pick_rows,
       CASE WHEN date_packed BETWEEN 1 AND 99999999
            THEN try_strptime(rpad(date_packed::VARCHAR, 8, '0'), '%Y%m%d')::DATE END AS pick_date
FROM pick_history
GROUP BY date_packed
