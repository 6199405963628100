WITH unfilled AS (SELECT * FROM position_sheets)
SELECT * FROM {{positions_with_filled_text}}
