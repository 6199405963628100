-- uses: packed_dates, packed_times
SELECT date_packed, pick_hour, pick_minute, pick_date,
       pick_date IS NOT NULL AND length(date_packed::VARCHAR) = 8 AS reportable,
       count(*) AS pick_rows
FROM pick_history JOIN packed_dates USING (date_packed) LEFT JOIN packed_times USING (time_packed)
WHERE date_packed > 0
GROUP BY ALL
