-- uses: enrich_positions
SELECT pick_date, article_id, pack_size, level_value, unpacked FROM enrich_positions
