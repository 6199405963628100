-- uses: sheets_with_numbers
WITH unfilled AS (
    SELECT * EXCLUDE (text) REPLACE ({{date_of_text}} AS pick_date)
    FROM (SELECT *, pick_date AS text FROM sheets_with_numbers)
)
SELECT * FROM {{positions_with_filled_text}}
