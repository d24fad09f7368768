-- A text cell read as a number without its fraction.
CASE WHEN regexp_full_match($input, ' *[+-]?[0-9]+(\.[0-9]*)? *')
     THEN try_cast(regexp_extract($input, '[+-]?[0-9]+') AS BIGINT)
     ELSE try_cast(trunc({{cell_number:$input}}) AS BIGINT) END
