-- The text name in a literal record, with its escapes decoded.
CASE WHEN regexp_matches($input, $$['"]name['"] *: *['"]$$) THEN array_to_string(
    list_transform(
        regexp_extract_all(
            regexp_extract($input, $$['"]name['"] *: *('([^'\\]|\\.)*'|"([^"\\]|\\.)*")$$, 1)[2:-2],
            '\\x..|\\u....|\\U........|\\.|[^\\]+'
        ),
        lambda piece: CASE
            WHEN regexp_matches(piece, '^\\[xuU]') THEN chr(('0x' || piece[3:])::INTEGER)
            WHEN piece = '\n' THEN chr(10)
            WHEN piece = '\r' THEN chr(13)
            WHEN piece = '\t' THEN chr(9)
            WHEN piece IN ('\\', '\"', '\''') THEN piece[2]
            ELSE piece
        END
    ),
    ''
) END
