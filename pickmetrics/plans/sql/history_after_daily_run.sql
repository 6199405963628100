-- uses: current_history, backfilled_hours
WITH recomputed AS (SELECT * FROM backfilled_hours WHERE pick_date = DATE '2024-03-05')
SELECT * FROM current_history ANTI JOIN recomputed USING (history_id)
UNION ALL BY NAME
SELECT * FROM recomputed
