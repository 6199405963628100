-- uses: current_history
WITH expected AS (
    SELECT segment,
           unnest(generate_series(min(pick_date), max(pick_date), INTERVAL 1 DAY))::DATE
               AS pick_date
    FROM current_history
    WHERE segment IS NOT NULL AND pick_date IS NOT NULL
    GROUP BY segment
), days AS (
    SELECT segment, pick_date,
           23 - count(DISTINCT hour_from) FILTER (hour_from BETWEEN 0 AND 22) AS missing
    FROM expected LEFT JOIN current_history USING (segment, pick_date)
    WHERE isodow(pick_date) <= 5
    GROUP BY ALL
), runs AS (
    SELECT *, count(*) FILTER (missing = 0) OVER (PARTITION BY segment ORDER BY pick_date) AS run
    FROM days
)
SELECT segment, min(pick_date) AS gap_start, max(pick_date) AS gap_end, count(*) AS days,
       sum(missing)::BIGINT AS missing_hours
FROM runs
WHERE missing > 0
GROUP BY segment, run
