SELECT day::DATE AS pick_date, 'MOK' AS segment
FROM generate_series(DATE '2023-12-11', DATE '2024-03-10', INTERVAL 1 DAY) AS days (day)
