-- The detail table with each position's minute of the day, where it has a real one.
-- uses: enrich_positions
SELECT *,
       CASE WHEN pick_hour <= 23 AND pick_minute BETWEEN '00' AND '59'
            THEN 60 * pick_hour + try_cast(pick_minute AS INTEGER) END AS minute
FROM enrich_positions
