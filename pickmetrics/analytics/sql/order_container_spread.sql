-- uses: enrich_positions
SELECT order_id, count(*) AS positions, coalesce(sum(line_volume), 0) AS volume,
       min(pick_date) AS first_date, max(pick_date) AS last_date,
       count(DISTINCT (pick_date, container_id)) FILTER (container_id <> '') AS containers,
       count(DISTINCT (pick_date, container_id)) FILTER (container_id <> '' AND orders > 1)
           AS shared_containers
FROM (
    SELECT *, count(DISTINCT order_id) OVER (PARTITION BY pick_date, container_id) AS orders
    FROM enrich_positions
    WHERE order_id <> ''
)
GROUP BY order_id
