-- uses: accepted_picks, master_rows
WITH picked AS (
    SELECT article_id, count(*) AS pick_rows, min(pick_date) AS first_date,
           max(pick_date) AS last_date
    FROM accepted_picks
    WHERE article_id IS NOT NULL
    GROUP BY article_id
), known AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS n FROM master_rows
)
SELECT DISTINCT article_id,
       CASE WHEN n IS NULL THEN 'unknown'
            WHEN n > 1 THEN 'conflicting'
            WHEN coalesce(pack_size, 0) <= 0 THEN 'bad_pack_size'
            WHEN coalesce(piece_volume, 0) <= 0 OR coalesce(pack_volume, 0) <= 0 THEN 'bad_volume'
       END AS problem,
       coalesce(n, 0) AS master_rows, pick_rows, first_date, last_date
FROM picked LEFT JOIN known USING (article_id)
WHERE problem IS NOT NULL
