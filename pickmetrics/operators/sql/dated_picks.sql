SELECT * FROM pick_history WHERE date_packed BETWEEN 10000101 AND 99991231
