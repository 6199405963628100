-- Rule: the rounded KPIs of each hour that occurs in the table `detail`.
WITH grouped AS (SELECT struct_pack(pick_date, segment, pick_hour) AS key, * FROM detail)
SELECT pick_date, segment, pick_hour,
       round_even(volume_per_position * 100, 0) / 100 AS volume_per_position,
       round_even(picks_per_position * 100, 0) / 100 AS picks_per_position,
       round_even(positions_per_list * 100, 0) / 100 AS positions_per_list,
       round_even(positions_per_stop * 100, 0) / 100 AS positions_per_stop,
       round_even(utilization * 10000, 0) / 10000 AS utilization,
       round_even(unpacked_share * 10000, 0) / 10000 AS unpacked_share,
       round_even(key_account_share * 10000, 0) / 10000 AS key_account_share,
       round_even(shuttle_share * 10000, 0) / 10000 AS shuttle_share,
       round_even(late_share * 10000, 0) / 10000 AS late_share
FROM {{kpis_of_groups}}
