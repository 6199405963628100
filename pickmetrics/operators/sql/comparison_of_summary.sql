-- Rule: the comparison table for the tables `summary` and `history`.
SELECT * EXCLUDE (value)
FROM {{summary_against_history}}
WHERE metric NOT IN ('positions', 'volume_per_container')
