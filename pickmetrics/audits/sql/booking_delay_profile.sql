-- uses: timed_picks
SELECT pick_date, pick_rows,
       delays[(pick_rows * 50 + 99) // 100] AS delay_p50,
       delays[(pick_rows * 95 + 99) // 100] AS delay_p95,
       delays[(pick_rows * 99 + 99) // 100] AS delay_p99,
       delays[-1] AS delay_max, booked_later_day
FROM (
    SELECT pick_date, count(*) AS pick_rows,
           list_sort(list(date_diff('second', picked_at, date_trunc('second', booked_at))))
               AS delays,
           count(*) FILTER (booked_at::DATE > pick_date) AS booked_later_day
    FROM timed_picks
    WHERE booked_at IS NOT NULL
    GROUP BY pick_date
)
