-- A quoted or bare list of an old hand-off file.
CASE
    WHEN $input = '[]' THEN []
    WHEN regexp_full_match($input, $$\['[^']*'(, '[^']*')*\]$$)
        THEN regexp_extract_all($input, $$'([^']*)'$$, 1)
    WHEN $input LIKE '[%]' AND $input[2] != '''' THEN string_split($input[2:-2], ', ')
END
