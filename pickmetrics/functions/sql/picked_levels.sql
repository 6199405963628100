SELECT level_code, count(*) AS pick_rows, {{number_of_text}} AS level_value
FROM (SELECT level_code, right(level_code, 7) AS text FROM pick_history)
GROUP BY ALL
