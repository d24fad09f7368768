WITH records AS (
    SELECT 'movies' AS export, * FROM {{csv_records:movie_files}}
    UNION ALL
    SELECT 'ratings', * FROM {{csv_records:rating_files}}
),
headers AS (
    SELECT export, file_name, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS column_name
    FROM records WHERE record_pos = 0
),
trimmed AS (
    SELECT h.*, r.record_pos, trim(r.cells[column_no], ' ') AS cell
    FROM headers h
    LEFT JOIN records r ON r.export = h.export AND r.file_name = h.file_name AND r.record_pos > 0
),
kinds AS (
    SELECT *, CASE
        WHEN record_pos IS NULL THEN NULL
        WHEN coalesce(cell, '') = '' THEN 'empty'
        WHEN cell IN ('True', 'False') THEN 'boolean'
        WHEN regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS BIGINT) IS NOT NULL
            THEN 'integer'
        WHEN {{cell_number:cell}} IS NOT NULL THEN 'decimal'
        ELSE 'text'
    END AS kind
    FROM trimmed
),
counts AS (
    SELECT export, file_name, column_no::INTEGER AS column_no, column_name,
           count(*) FILTER (kind = 'empty') AS n_empty,
           count(*) FILTER (kind = 'boolean') AS n_boolean,
           count(*) FILTER (kind = 'integer') AS n_integer,
           count(*) FILTER (kind = 'decimal') AS n_decimal,
           count(*) FILTER (kind = 'text') AS n_text
    FROM kinds GROUP BY ALL
)
SELECT export, file_name, column_no, column_name,
       CASE
           WHEN n_text > 0 OR n_boolean + n_integer + n_decimal = 0 THEN 'string'
           WHEN n_integer + n_decimal = 0 THEN 'boolean'
           WHEN n_boolean > 0 THEN 'string'
           WHEN n_decimal = 0 THEN 'bigint'
           ELSE 'double'
       END AS inferred_type,
       n_empty, n_boolean, n_integer, n_decimal, n_text
FROM counts
