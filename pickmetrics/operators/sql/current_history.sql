SELECT * EXCLUDE (row_no)
FROM kpi_history
QUALIFY row_no = max(row_no) OVER (PARTITION BY history_id)
