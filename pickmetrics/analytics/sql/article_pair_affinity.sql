-- uses: accepted_picks
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS lists
    FROM (
        SELECT DISTINCT pick_date, pick_list_id, article_id
        FROM accepted_picks
        WHERE pick_list_id <> '' AND article_id <> ''
    )
)
SELECT a.article_id AS article_a, b.article_id AS article_b, count(*) AS lists_both,
       a.lists AS lists_a, b.lists AS lists_b,
       count(*) * (SELECT count(DISTINCT (pick_date, pick_list_id)) FROM entries)
           / (a.lists * b.lists) AS lift
FROM entries AS a JOIN entries AS b USING (pick_date, pick_list_id)
WHERE a.article_id < b.article_id
GROUP BY a.article_id, b.article_id, a.lists, b.lists
HAVING count(*) >= 3
