-- uses: current_history, backfilled_hours
SELECT * FROM current_history ANTI JOIN backfilled_hours USING (history_id)
UNION ALL BY NAME
SELECT * FROM backfilled_hours
