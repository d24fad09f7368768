WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), exploded AS (
    SELECT row_no, unnest(words) AS w, unnest(range(len(words))) AS place FROM texts
), trigrams AS (
    SELECT *, lag(w, 1) OVER in_text AS v, lag(w, 2) OVER in_text AS u
    FROM exploded
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
), counted_elsewhere AS (
    SELECT row_no, place,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY row_no), 1) AS n0,
        count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY row_no, w) AS n1,
        count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY row_no, v, w) AS n2,
        count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY row_no, u, v, w) AS n3
    FROM trigrams
), scored AS (
    SELECT row_no, n1 = 0 AS unseen,
        least(place + 1, 3) - sign(n1) - sign(n2) - sign(n3) AS backoffs,
        CASE
            WHEN n3 > 0 THEN n3 / lag(n2) OVER in_text
            WHEN n2 > 0 THEN n2 / lag(n1) OVER in_text
            ELSE greatest(n1, 1) / n0
        END AS ratio
    FROM counted_elsewhere
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
), summed AS (
    SELECT doc_id, count(ratio) AS n_words,
        coalesce(sum(ln(ratio) + backoffs * ln(0.4)), 0) AS log_score,
        coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
        count(*) FILTER (unseen) AS n_unseen
    FROM texts LEFT JOIN scored USING (row_no)
    GROUP BY row_no, doc_id
)
SELECT *, exp(-log_score / nullif(n_words, 0)) AS perplexity FROM summed
