-- uses: normalize_position_sheets
WITH positions AS (SELECT *, 'MOK' AS segment FROM normalize_position_sheets),
     detail AS (SELECT * FROM {{detail_of_positions}} WHERE pick_date IS NOT NULL),
     days AS (SELECT DISTINCT pick_date, segment FROM detail)
SELECT *, history_id IN (SELECT history_id FROM kpi_history) AS replaced FROM {{matrix_of_detail}}
