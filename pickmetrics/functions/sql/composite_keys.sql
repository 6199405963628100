-- uses: enrich_positions
SELECT container_id, order_id, stop_id, pick_list_id, container_order_key, stop_list_key
FROM enrich_positions
