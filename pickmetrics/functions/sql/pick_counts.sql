-- uses: enrich_positions
SELECT pick_date, article_id, quantity, pack_size, level_value, picks FROM enrich_positions
