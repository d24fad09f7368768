-- The names in a genres cell; none if the cell or any of its records is unreadable.
SELECT if(list_count(names) = len(names), names, [])
FROM (
    SELECT CASE WHEN regexp_full_match($input, '\[ *(' || {{record_pattern}} || ' *,? *)*\]')
        THEN list_transform(
            regexp_extract_all($input, {{record_pattern}}),
            lambda item: replace({{record_name:item}}, ' ', '_')
        ) END AS names
)
