-- uses: enrich_positions
SELECT pick_month, area,
       row_number() OVER (PARTITION BY pick_month, area
                          ORDER BY unpacked_positions DESC, article_id)::INTEGER AS article_rank,
       article_id, positions, unpacked_positions, unpacked_picks
FROM (
    SELECT date_trunc('month', pick_date)::DATE AS pick_month, area, article_id,
           count(*) AS positions, count(*) FILTER (unpacked) AS unpacked_positions,
           coalesce(sum(picks) FILTER (unpacked), 0) AS unpacked_picks
    FROM enrich_positions
    WHERE article_id <> ''
    GROUP BY ALL
)
WHERE unpacked_positions > 0
QUALIFY article_rank <= 10
