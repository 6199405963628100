-- uses: site_summary, current_history
WITH summary AS (SELECT * FROM site_summary), history AS (SELECT * FROM current_history)
SELECT * FROM {{summary_against_history}}
