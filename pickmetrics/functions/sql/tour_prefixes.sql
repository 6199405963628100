SELECT tour, count(*) AS pick_rows, tour[:2] AS tour_key FROM pick_history GROUP BY tour
