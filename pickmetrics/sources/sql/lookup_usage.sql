-- uses: usable_tours
SELECT *, (SELECT count(*) FROM pick_history WHERE tour[:2] = tour_key) AS pick_rows
FROM usable_tours
