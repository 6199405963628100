-- uses: hourly_kpis, current_history
WITH recomputed AS (
    SELECT history_id, metric, value AS recomputed_value
    FROM hourly_kpis
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('_per_|utilization|_share')))
), stored AS (
    SELECT history_id, metric, CASE WHEN isfinite(value) THEN value END AS stored_value
    FROM current_history
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS('_per_|utilization|_share')))
)
SELECT history_id, metric,
       CASE WHEN stored.history_id IS NULL AND recomputed_value IS NOT NULL THEN 'not_stored'
            WHEN (stored_value IS NULL) <> (recomputed_value IS NULL) THEN 'null_mismatch'
            WHEN abs(stored_value - recomputed_value)
                 > CASE WHEN contains(metric, '_per_') THEN 0.015 ELSE 0.00015 END THEN 'differs'
       END AS state,
       stored_value, recomputed_value
FROM recomputed LEFT JOIN stored USING (history_id, metric)
WHERE state IS NOT NULL
