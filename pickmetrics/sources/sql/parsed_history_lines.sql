WITH split AS (
    SELECT line_no, CASE WHEN len(parts) = 14 THEN parts END AS f
    FROM (SELECT *, string_split(line_text, ';') AS parts FROM history_lines)
    WHERE line_text <> '' AND NOT starts_with(line_text, 'hour_from;')
), converted AS (
    SELECT *, [{{number_of_text}} FOR text IN f] AS n, [{{date_of_text}} FOR text IN f] AS d
    FROM split
)
SELECT line_no,
       CASE WHEN f IS NULL THEN 'bad_field_count' WHEN f[14] = '' THEN 'no_id' ELSE 'ok' END
           AS verdict,
       nullif(f[14], '') AS history_id, d[12] AS pick_date, nullif(f[13], '') AS segment,
       CASE WHEN n[1] = floor(n[1]) THEN try_cast(n[1] AS INTEGER) END AS hour_from,
       CASE WHEN n[2] = floor(n[2]) THEN try_cast(n[2] AS INTEGER) END AS hour_to,
       n[3] AS volume_per_position, n[4] AS picks_per_position, n[5] AS positions_per_list,
       n[6] AS positions_per_stop, n[7] AS utilization, n[8] AS unpacked_share,
       n[9] AS key_account_share, n[10] AS shuttle_share, n[11] AS late_share
FROM converted
