-- uses: current_history
SELECT pick_date, segment,
       avg(CASE WHEN isfinite(COLUMNS('_per_|utilization|_share'))
                THEN COLUMNS('_per_|utilization|_share') END)
FROM current_history
WHERE pick_date IS NOT NULL AND segment IS NOT NULL
GROUP BY pick_date, segment
