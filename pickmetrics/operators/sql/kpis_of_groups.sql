-- Rule: all twelve KPIs, unrounded, for each value of the struct `key` in the table `grouped`.
WITH of_positions AS (
    SELECT key, count(*) AS positions, avg(line_volume) AS volume_per_position,
           avg(picks) AS picks_per_position, avg(unpacked::DOUBLE) AS unpacked_share,
           avg((tour_category = 'GK')::DOUBLE) AS key_account_share,
           avg((tour_category = 'P')::DOUBLE) AS shuttle_share,
           avg((tour_category = 'N')::DOUBLE) AS late_share
    FROM grouped
    GROUP BY key
), containers AS (
    SELECT key, count(*) AS n, sum(line_volume) AS volume FROM grouped GROUP BY key, container_id
), of_containers AS (
    SELECT key, avg(n::DOUBLE) AS positions_per_container, avg(volume) AS volume_per_container,
           avg(volume) / 62.5 AS utilization
    FROM containers
    GROUP BY key
), of_lists AS (
    SELECT key, avg(n::DOUBLE) AS positions_per_list
    FROM (SELECT key, count(*) AS n FROM grouped GROUP BY key, pick_list_id)
    GROUP BY key
), of_stops AS (
    SELECT key, avg(n::DOUBLE) AS positions_per_stop
    FROM (SELECT key, count(*) AS n FROM grouped GROUP BY key, stop_id)
    GROUP BY key
)
SELECT unnest(key), * EXCLUDE (key)
FROM of_positions JOIN of_containers USING (key) JOIN of_lists USING (key) JOIN of_stops USING (key)
