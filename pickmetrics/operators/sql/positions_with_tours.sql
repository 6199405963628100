-- uses: extract_positions, usable_tours
SELECT * EXCLUDE (tour_key) FROM extract_positions LEFT JOIN usable_tours ON tour[:2] = tour_key
