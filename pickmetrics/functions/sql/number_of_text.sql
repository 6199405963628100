-- Rule: the finite decimal number that a value named `text` stands for.
CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
          AND isfinite(try_cast(text AS DOUBLE))
     THEN try_cast(text AS DOUBLE) END
