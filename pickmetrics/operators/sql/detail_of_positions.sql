-- Rule: the table `positions` with keys, measures and tour data.
-- uses: usable_tours
WITH measured AS (
    SELECT * EXCLUDE (text),
           container_id || '_' || order_id || '_1' AS container_order_key,
           stop_id || '_' || pick_list_id AS stop_list_key,
           CASE WHEN quantity < pack_size THEN piece_volume * quantity
                ELSE quantity / nullif(pack_size, 0) * pack_volume END / 1000 AS line_volume,
           {{number_of_text}} AS level_value,
           CASE WHEN level_value < pack_size THEN quantity
                WHEN level_value >= pack_size THEN quantity / nullif(level_value, 0) END AS picks,
           CASE WHEN level_value = 0 THEN pack_size > 0
                ELSE pack_size / nullif(level_value, 0) > 1 END AS unpacked
    FROM (SELECT *, right(level_code, 7) AS text FROM positions)
)
SELECT * EXCLUDE (tour_key)
         REPLACE (CASE WHEN isfinite(line_volume) THEN line_volume END AS line_volume,
                  CASE WHEN isfinite(picks) THEN picks END AS picks)
FROM measured LEFT JOIN usable_tours ON tour[:2] = tour_key
