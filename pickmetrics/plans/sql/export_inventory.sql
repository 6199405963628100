-- uses: enrich_positions, daily_summary, hourly_kpis, kpi_comparison
WITH exported (report_table, pick_date, cells, text) AS (
    SELECT 'detail', pick_date, list_value(UNPACK(COLUMNS(*)::VARCHAR)),
           concat(pick_minute, site, area, rack, bin, level_code, article_id, article_name,
                  container_id, pick_list_id, package_id, stop_id, order_id, tour, unit_label,
                  segment, container_order_key, stop_list_key, tour_category)
    FROM enrich_positions
    UNION ALL
    SELECT 'summary', pick_date, list_value(UNPACK(COLUMNS(*)::VARCHAR)), segment || metric
    FROM daily_summary
    UNION ALL
    SELECT 'hourly', pick_date, list_value(UNPACK(COLUMNS(*)::VARCHAR)), segment || history_id
    FROM hourly_kpis
    UNION ALL
    SELECT 'comparison', pick_date, list_value(UNPACK(COLUMNS(*)::VARCHAR)), segment || metric
    FROM kpi_comparison
)
SELECT strftime(pick_date, '%Y%m%d') AS report_stamp, report_table, count(*) AS row_count,
       sum(len([cell FOR cell IN cells IF coalesce(cell, '') = '']))::BIGINT AS blank_cells,
       sum(length(text))::BIGINT AS text_chars
FROM exported
GROUP BY ALL
