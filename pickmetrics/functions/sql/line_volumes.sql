-- uses: enrich_positions
SELECT pick_date, article_id, quantity, pack_size, piece_volume, pack_volume, line_volume
FROM enrich_positions
