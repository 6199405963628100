SELECT * EXCLUDE (row_no), row_no, 'stored' AS origin FROM kpi_history
UNION ALL BY NAME
SELECT *, 'update' AS origin FROM history_updates
