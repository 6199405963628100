-- uses: history_overview
SELECT pick_date, segment, volume_per_position, picks_per_position, positions_per_stop, utilization,
       unpacked_share
FROM history_overview
