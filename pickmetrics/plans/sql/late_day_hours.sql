-- uses: accepted_picks, site_positions, hourly_kpis
SELECT hourly_kpis.*,
       (SELECT count(*)
        FROM site_positions AS added
        WHERE added.site = 'GSL' AND added.first_booked >= TIMESTAMP '2024-03-06'
          AND added.pick_date = hourly_kpis.pick_date AND added.pick_hour = hour_from)
           AS positions_added
FROM hourly_kpis
WHERE pick_date IN (SELECT pick_date FROM accepted_picks WHERE booked_at >= TIMESTAMP '2024-03-06')
