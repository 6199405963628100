-- uses: daily_summary, current_history
WITH summary AS (SELECT * FROM daily_summary), history AS (SELECT * FROM current_history)
SELECT * FROM {{comparison_of_summary}}
