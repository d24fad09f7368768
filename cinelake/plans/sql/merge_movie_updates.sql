SELECT id, title, belongs_to_collection, genres, release_date, tagline, vote_average, vote_count,
       update_no
FROM (
    SELECT *, false AS withdrawn FROM {{first_clean_records}}
    UNION ALL BY NAME
    SELECT * FROM {{typed_cells:movie_updates}}
    WHERE id IS NOT NULL AND (
        withdrawn OR release_date IS NOT NULL AND vote_average IS NOT NULL AND vote_count IS NOT NULL
    )
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, update_no DESC) = 1
    AND NOT withdrawn
