SELECT DISTINCT article_id, article_name, unit_label,
       CASE WHEN isfinite(piece_volume) THEN piece_volume END AS piece_volume,
       CASE WHEN isfinite(pack_volume) THEN pack_volume END AS pack_volume,
       CASE WHEN isfinite(pack_size) THEN pack_size END AS pack_size
FROM article_master
WHERE company = '002' AND group_code = '999'
