-- A text cell read as a date whose month and day default to 1.
CASE WHEN regexp_full_match($input, '(?s) *[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)? *')
      AND NOT regexp_matches($input, '^ *0000')
     THEN try_cast(
         regexp_extract(regexp_extract($input, '[0-9-]+') || '-1-1', '[0-9]+-[0-9]+-[0-9]+') AS DATE
     ) END
