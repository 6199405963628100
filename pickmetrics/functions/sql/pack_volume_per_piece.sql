-- uses: master_rows
SELECT article_id, pack_volume, pack_size, pack_volume / nullif(pack_size, 0) AS per_piece
FROM master_rows
