-- uses: current_history
WITH incoming AS (
    SELECT history_id, pick_date, segment, count(*) OVER (PARTITION BY history_id) - 1 AS others,
           list_value(*COLUMNS('_per_|utilization|_share')) AS figures
    FROM history_updates
    QUALIFY row_number() OVER (PARTITION BY history_id ORDER BY batch_seq DESC, row_no DESC) = 1
), stored AS (
    SELECT history_id, list_value(*COLUMNS('_per_|utilization|_share')) AS old_figures
    FROM current_history
), judged AS (
    SELECT *,
           CASE WHEN old_figures IS NULL THEN 'inserted'
                WHEN old_figures IS NOT DISTINCT FROM figures THEN 'unchanged'
                WHEN list_count(figures) = 0 THEN 'blanked'
                ELSE 'changed' END AS outcome
    FROM incoming LEFT JOIN stored USING (history_id)
)
SELECT pick_date, segment,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'unchanged') AS unchanged,
       count(*) FILTER (outcome = 'blanked') AS blanked,
       count(*) FILTER (outcome = 'changed') AS changed,
       sum(others)::BIGINT AS superseded
FROM judged
GROUP BY ALL
