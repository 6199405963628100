-- uses: picks_with_articles
SELECT DISTINCT * FROM picks_with_articles
