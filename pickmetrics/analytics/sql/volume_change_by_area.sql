-- uses: enrich_positions
WITH areas AS (
    SELECT pick_date, area, avg(line_volume) AS mean,
           count(*) / sum(count(*)) OVER (PARTITION BY pick_date) AS share
    FROM enrich_positions
    WHERE line_volume IS NOT NULL
    GROUP BY pick_date, area
), shifted AS (
    SELECT * REPLACE (pick_date + 1 AS pick_date) FROM areas
), effects AS (
    SELECT *, (share - prior_share) * prior_mean_volume AS mix,
           share * (mean_volume - prior_mean_volume) AS rate
    FROM (
        SELECT pick_date, area, coalesce(areas.share, 0) AS share,
               coalesce(shifted.share, 0) AS prior_share,
               coalesce(areas.mean, shifted.mean) AS mean_volume,
               coalesce(shifted.mean, areas.mean) AS prior_mean_volume
        FROM areas FULL JOIN shifted USING (pick_date, area)
    )
)
SELECT * EXCLUDE (mix, rate),
       CASE WHEN abs(mix) < 1e-9 THEN 0 ELSE mix END AS mix_effect,
       CASE WHEN abs(rate) < 1e-9 THEN 0 ELSE rate END AS rate_effect
FROM effects
WHERE pick_date IN (SELECT pick_date FROM areas INTERSECT SELECT pick_date FROM shifted)
