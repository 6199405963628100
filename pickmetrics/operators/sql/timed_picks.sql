-- uses: accepted_picks
SELECT *,
       pick_date + make_time(time_packed // 10000, time_packed // 100 % 100, time_packed % 100)
           AS picked_at
FROM accepted_picks
WHERE time_packed BETWEEN 0 AND 235959 AND time_packed // 100 % 100 < 60 AND time_packed % 100 < 60
