-- The positions of all sites, each with its segment and the time it was first booked.
-- uses: site_pick_lines, master_rows
WITH unfilled AS (
    SELECT pick_date, pick_hour, pick_minute, site, area, rack, bin, level_code, article_id,
           article_name, quantity, piece_volume, pack_volume, container_id, pick_list_id,
           package_id, stop_id, order_id, pack_size, tour, unit_label,
           CASE site WHEN 'GSL' THEN 'MOK' ELSE site END AS segment, 1 AS segment_no,
           min(coalesce(booked_at, TIMESTAMP '-infinity')) AS first_booked
    FROM site_pick_lines LEFT JOIN master_rows USING (article_id)
    GROUP BY ALL
)
SELECT * FROM {{positions_with_filled_text}}
