WITH successors AS {{fallback_neighbors}}
SELECT record_no, similar_record_no, cosine
FROM (
    SELECT record_no, similar_record_no, cosine FROM {{shared_term_cosines}}
    UNION ALL
    SELECT record_no, successor, 0 FROM successors
)
JOIN successors USING (record_no)
WHERE similar_record_no != record_no OR successor = record_no
QUALIFY row_number() OVER (
    PARTITION BY record_no
    ORDER BY round(cosine, 9) DESC, similar_record_no != successor, similar_record_no
) = 1
