-- uses: pick_lines, master_rows
SELECT pick_date, pick_hour, pick_minute, site, area, rack, bin, level_code, article_id,
       article_name, quantity, piece_volume, pack_volume, container_id, pick_list_id, package_id,
       stop_id, order_id, pack_size, tour, unit_label
FROM pick_lines LEFT JOIN master_rows USING (article_id)
