-- uses: area_kpis
SELECT pick_date, area, key_account_share, shuttle_share, late_share FROM area_kpis
