SELECT * EXCLUDE (n) REPLACE (
    CASE WHEN n[1] = floor(n[1]) THEN try_cast(n[1] AS INTEGER) END AS pick_hour,
    n[2] AS quantity, n[3] AS piece_volume, n[4] AS pack_volume, n[5] AS pack_size)
FROM (
    SELECT *, [{{number_of_text}}
               FOR text IN [pick_hour, quantity, piece_volume, pack_volume, pack_size]] AS n
    FROM position_sheets
)
