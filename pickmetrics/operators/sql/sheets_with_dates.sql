SELECT * EXCLUDE (text) REPLACE ({{date_of_text}} AS pick_date)
FROM (SELECT *, pick_date AS text FROM position_sheets)
