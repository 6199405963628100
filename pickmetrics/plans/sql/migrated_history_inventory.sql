-- uses: current_history, parsed_history_lines
WITH migrated AS (
    SELECT *, false AS is_text FROM current_history
    UNION ALL BY NAME
    SELECT *, true AS is_text
    FROM parsed_history_lines ANTI JOIN current_history USING (history_id)
    WHERE verdict = 'ok'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY history_id)
)
SELECT date_trunc('month', pick_date)::DATE AS pick_month, segment, count(*) AS history_rows,
       count(*) FILTER (is_text) AS from_text, count(DISTINCT pick_date) AS days,
       count(*) FILTER (any_figure IS NULL) AS idle_rows,
       coalesce(sum(volume_per_position) FILTER (isfinite(volume_per_position)), 0) AS volume_total
FROM (SELECT *, coalesce(*COLUMNS('_per_|utilization|_share')) AS any_figure FROM migrated)
GROUP BY ALL
