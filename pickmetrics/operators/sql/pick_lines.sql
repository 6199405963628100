-- uses: site_pick_lines
SELECT * EXCLUDE (time_packed, booked_at) FROM site_pick_lines WHERE site = 'GSL'
