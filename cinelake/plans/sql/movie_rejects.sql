SELECT record_no, r.id AS raw_id, r.title,
       list_sort(list_distinct([
           if(r.id IS NULL, 'id', NULL),
           if(r.release_date IS NULL, 'release_date', NULL),
           if(r.vote_average IS NULL, 'vote_average', NULL),
           if(r.vote_count IS NULL, 'vote_count', NULL)
       ])) AS missing,
       list_sort(list_distinct([
           if(r.id IS NOT NULL AND t.id IS NULL, 'id', NULL),
           if(r.release_date IS NOT NULL AND t.release_date IS NULL, 'release_date', NULL),
           if(r.vote_average IS NOT NULL AND t.vote_average IS NULL, 'vote_average', NULL),
           if(r.vote_count IS NOT NULL AND t.vote_count IS NULL, 'vote_count', NULL)
       ])) AS malformed
FROM movies_raw r
JOIN {{typed_cells:movies_raw}} t USING (record_no)
WHERE t.id IS NULL OR t.release_date IS NULL OR t.vote_average IS NULL OR t.vote_count IS NULL
