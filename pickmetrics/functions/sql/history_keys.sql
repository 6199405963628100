SELECT row_no, history_id,
       concat(pick_date, '_', segment, '_', hour_from, '_', hour_from + 1) AS expected_id
FROM kpi_history
