-- uses: enrich_positions
WITH periods AS (
    SELECT DISTINCT pick_date AS last_day, unnest(['month', 'year']) AS period FROM enrich_positions
), members AS (
    SELECT *, unnest(['month', 'year']) AS period FROM enrich_positions
)
SELECT last_day AS pick_date, periods.period, count(*) AS positions,
       avg(line_volume) AS volume_per_position, avg(picks) AS picks_per_position,
       count(*) / count(DISTINCT (members.pick_date, container_id)) AS positions_per_container,
       count(*) / count(DISTINCT (members.pick_date, stop_id)) AS positions_per_stop,
       sum(line_volume)
           / count(DISTINCT (members.pick_date, container_id)) FILTER (line_volume IS NOT NULL)
           / 62.5 AS utilization,
       avg(unpacked::DOUBLE) AS unpacked_share, count(DISTINCT article_id) AS articles
FROM periods
JOIN members
    ON members.period = periods.period AND members.pick_date <= last_day
    AND date_trunc(members.period, members.pick_date) = date_trunc(periods.period, last_day)
GROUP BY last_day, periods.period
