-- uses: history_overview
SELECT pick_date, segment, metric, value
FROM history_overview
UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (pick_date, segment))))
