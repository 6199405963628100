-- uses: area_kpis
SELECT pick_date, area, positions_per_container, positions_per_list, positions_per_stop
FROM area_kpis
