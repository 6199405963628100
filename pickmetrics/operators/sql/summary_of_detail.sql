-- Rule: the summary rows of the table `detail`.
WITH grouped AS (SELECT struct_pack(pick_date, segment) AS key, * FROM detail)
SELECT pick_date, segment, metric, value
FROM (SELECT * REPLACE (positions::DOUBLE AS positions) FROM {{kpis_of_groups}})
UNPIVOT INCLUDE NULLS (value FOR metric IN (
    positions, volume_per_position, picks_per_position, positions_per_container, positions_per_stop,
    volume_per_container, utilization, unpacked_share))
