-- uses: appended_history
SELECT origin, row_no, batch_seq, row_number() OVER versions AS version_no,
       lead(origin) OVER versions IS NULL AS is_current,
       lag(figures) OVER versions IS DISTINCT FROM figures AS changed,
       * EXCLUDE (origin, row_no, batch_seq, figures)
FROM (SELECT *, list_value(*COLUMNS('_per_|utilization|_share')) AS figures FROM appended_history)
WINDOW versions AS (PARTITION BY history_id ORDER BY batch_seq NULLS FIRST, row_no)
