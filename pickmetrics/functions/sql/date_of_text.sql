-- Rule: the date with which a value named `text` begins.
CASE WHEN regexp_matches(text, '^ *\d{4}-\d\d-\d\d([ T]|$)')
          AND NOT starts_with(ltrim(text, ' '), '0000')
     THEN try_cast(ltrim(text, ' ')[:10] AS DATE) END
