WITH RECURSIVE split AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT row_no, doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, 1)), lambda n: coalesce(array_to_string(words[n + 1:n + 5], ' '), '')
    )) AS shingles
    FROM split
), listed AS (
    SELECT row_no, doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT own.row_no, own.doc_id, other.doc_id AS other_id
    FROM listed own JOIN listed other ON own.shingle = other.shingle AND own.row_no <> other.row_no
    GROUP BY own.row_no, own.doc_id, own.size, other.row_no, other.doc_id, other.size
    HAVING 5 * count(*) >= 4 * (own.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS least_id FROM documents
    UNION
    SELECT links.doc_id, least_id FROM links JOIN reached ON reached.doc_id = other_id WHERE least_id < links.doc_id
), classes AS (
    SELECT doc_id, min(least_id) AS class_id FROM reached GROUP BY doc_id
), degrees AS (
    SELECT doc_id, count(*) // count(DISTINCT row_no) AS n_links FROM links GROUP BY doc_id
)
SELECT doc_id, class_id, coalesce(n_links, 0) AS n_links
FROM documents JOIN classes USING (doc_id) LEFT JOIN degrees USING (doc_id)
