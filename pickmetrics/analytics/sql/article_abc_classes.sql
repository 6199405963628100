-- uses: extract_positions
SELECT article_id, positions, article_rank, covered / everything AS cumulative_share,
       CASE WHEN (covered - positions) * 100 < everything * 80 THEN 'A'
            WHEN (covered - positions) * 100 < everything * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT article_id, count(*) AS positions, row_number() OVER ranking AS article_rank,
           sum(count(*)) OVER ranking AS covered, sum(count(*)) OVER () AS everything
    FROM extract_positions
    WHERE article_id <> ''
    GROUP BY article_id
    WINDOW ranking AS (ORDER BY count(*) DESC, article_id)
)
