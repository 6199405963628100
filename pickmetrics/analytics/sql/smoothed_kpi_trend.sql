-- uses: daily_values
SELECT segment, metric, pick_date, len(so_far) AS step, value,
       list_reduce(so_far, lambda line, next: 0.2::DOUBLE * next + 0.8::DOUBLE * line) AS smoothed
FROM (
    SELECT *, list(value) OVER (PARTITION BY segment, metric ORDER BY pick_date) AS so_far
    FROM daily_values
    WHERE value IS NOT NULL
)
