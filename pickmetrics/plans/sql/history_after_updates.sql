-- uses: append_history_versions
SELECT * EXCLUDE (origin, row_no, batch_seq, version_no, is_current, changed)
FROM append_history_versions
WHERE is_current
