SELECT record_no, term, count(*) AS term_count
FROM (SELECT record_no, unnest({{text_terms:text}}) AS term FROM {{feature_texts}})
GROUP BY ALL
