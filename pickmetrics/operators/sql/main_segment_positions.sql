-- uses: segment_positions
SELECT * FROM segment_positions WHERE segment = 'MOK'
