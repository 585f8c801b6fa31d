WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2]) FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingled a JOIN shingled b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), linked AS (
    SELECT one, other
    FROM overlapping JOIN sized a ON a.doc_id = one JOIN sized b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM worded
    UNION
    SELECT doc_id, other FROM reachable JOIN linked ON one = reached
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(reached) FROM reachable r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM linked WHERE one = s.doc_id) AS n_links
FROM sized s
