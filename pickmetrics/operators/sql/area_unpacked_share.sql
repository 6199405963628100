-- uses: area_kpis
SELECT pick_date, area, unpacked_share FROM area_kpis
