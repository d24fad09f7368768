-- The terms of a text. DuckDB's lower() lacks Unicode's rules for a dotted I and a final sigma.
regexp_extract_all(
    lower(regexp_replace(replace($input, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')),
    '[\pL\pN_]{2,}'
)
