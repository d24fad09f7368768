-- The records of a table of CSV files as lists of cells; the header has position 0.
SELECT file_name,
       position - 1 AS record_pos,
       list_transform(
           regexp_extract_all(record || ',', '(("[^"]*")+|[^,]*),', 1),
           lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
       ) AS cells
FROM (
    SELECT file_name, unnest(records) AS record, generate_subscripts(records, 1) AS position
    FROM (SELECT file_name, regexp_extract_all(csv_text, '("[^"]*"|[^"\r\n])+') AS records FROM $input)
)
