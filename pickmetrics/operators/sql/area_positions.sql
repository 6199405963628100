-- uses: area_kpis
SELECT pick_date, area, positions FROM area_kpis
