WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(ifnull(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT here, there
    FROM (
        SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS shared
        FROM shingles AS a JOIN shingles AS b USING (shingle)
        GROUP BY ALL
    )
    JOIN sizes AS a ON a.doc_id = here JOIN sizes AS b ON b.doc_id = there
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
