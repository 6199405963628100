-- uses: area_kpis
SELECT pick_date, area, volume_per_position, picks_per_position FROM area_kpis
