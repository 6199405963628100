-- uses: segment_positions
SELECT * EXCLUDE (segment, segment_no) FROM segment_positions WHERE site = 'GSL'
