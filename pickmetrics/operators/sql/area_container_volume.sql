-- uses: area_kpis
SELECT pick_date, area, volume_per_container FROM area_kpis
