-- uses: backfilled_summary, history_after_backfill
WITH summary AS (SELECT * FROM backfilled_summary),
     history AS (SELECT * FROM history_after_backfill)
SELECT * FROM {{comparison_of_summary}}
