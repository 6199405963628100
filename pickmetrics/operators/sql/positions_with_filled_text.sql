-- Rule: the table `unfilled` with '' for missing text.
SELECT * REPLACE (
    coalesce(pick_minute, '') AS pick_minute, coalesce(site, '') AS site,
    coalesce(area, '') AS area, coalesce(rack, '') AS rack, coalesce(bin, '') AS bin,
    coalesce(level_code, '') AS level_code, coalesce(article_id, '') AS article_id,
    coalesce(article_name, '') AS article_name, coalesce(container_id, '') AS container_id,
    coalesce(pick_list_id, '') AS pick_list_id, coalesce(package_id, '') AS package_id,
    coalesce(stop_id, '') AS stop_id, coalesce(order_id, '') AS order_id,
    coalesce(tour, '') AS tour, coalesce(unit_label, '') AS unit_label)
FROM unfilled
