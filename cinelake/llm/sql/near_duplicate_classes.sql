WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_no,
        unnest([words[start:start + 4] FOR start IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM texts
), sized AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS n FROM shingles
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.n, b.n
    HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))
), reached AS (
    SELECT * FROM links
    UNION
    SELECT reached.row_no, links.other FROM reached JOIN links ON reached.other = links.row_no
), classes AS (
    SELECT reached.row_no, min(doc_id) AS class_id, count(*) AS class_size
    FROM reached JOIN texts ON reached.other = texts.row_no
    GROUP BY reached.row_no
), degrees AS (
    SELECT row_no, count(*) - 1 AS n_links FROM links GROUP BY row_no
)
SELECT doc_id, class_id, class_size, n_links
FROM texts JOIN classes USING (row_no) JOIN degrees USING (row_no)
