-- uses: accepted_picks
WITH RECURSIVE parts AS (
    SELECT DISTINCT order_id, pick_date, nullif(container_id, '') AS container_id
    FROM accepted_picks
    WHERE order_id <> ''
), links AS (
    SELECT DISTINCT one.order_id AS source, other.order_id AS target
    FROM parts AS one JOIN parts AS other USING (pick_date, container_id)
), reach (order_id, reached) AS (
    SELECT DISTINCT order_id, order_id FROM parts
    UNION
    SELECT order_id, target FROM reach JOIN links ON source = reached
)
SELECT order_id, min(reached) AS group_id, count(*) AS group_orders FROM reach GROUP BY order_id
