-- uses: site_pick_lines
SELECT pick_date, area, sum(copies)::BIGINT AS pick_rows, count(*) AS distinct_picks,
       sum(merges)::BIGINT AS minute_merges,
       pick_rows - distinct_picks - minute_merges AS plain_repeats,
       coalesce(sum(quantity * merges), 0) AS merged_quantity
FROM (
    SELECT * EXCLUDE (time_packed, booked_at), count(*) AS copies,
           count(DISTINCT coalesce(time_packed::VARCHAR, 'none')) - 1 AS merges
    FROM site_pick_lines
    WHERE site = 'GSL'
    GROUP BY ALL
)
GROUP BY pick_date, area
