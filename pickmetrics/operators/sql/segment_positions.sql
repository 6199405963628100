-- uses: site_positions
SELECT * EXCLUDE (first_booked) FROM site_positions
