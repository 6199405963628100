-- uses: area_kpis
SELECT pick_date, area, utilization FROM area_kpis
