SELECT time_packed, count(*) AS pick_rows, clock[1:2]::INTEGER AS pick_hour,
       clock[3:4] AS pick_minute
FROM (
    SELECT time_packed,
           CASE WHEN time_packed BETWEEN 0 AND 999999 THEN printf('%06d', time_packed) END AS clock
    FROM pick_history
)
GROUP BY ALL
