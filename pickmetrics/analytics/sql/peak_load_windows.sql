-- uses: position_minutes
SELECT DISTINCT ON (pick_date, area) pick_date, area, minute AS start_minute,
       count(*) OVER (PARTITION BY pick_date, area ORDER BY minute
                      RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS peak_positions,
       count(*) OVER (PARTITION BY pick_date, area) AS day_positions
FROM position_minutes
WHERE minute IS NOT NULL
ORDER BY peak_positions DESC, start_minute
