WITH RECURSIVE vectors AS (
    SELECT row_number() OVER () AS row_no, vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT own.row_no, own.vec_id, other.vec_id AS other_id
    FROM vectors own JOIN vectors other ON own.row_no <> other.row_no
    WHERE list_cosine_similarity(own.vector, other.vector) >= 0.9
), reached AS (
    SELECT vec_id, vec_id AS least_id FROM embeddings
    UNION
    SELECT links.vec_id, least_id FROM links JOIN reached ON reached.vec_id = other_id WHERE least_id < links.vec_id
), components AS (
    SELECT vec_id, min(least_id) AS component_id FROM reached GROUP BY vec_id
), degrees AS (
    SELECT vec_id, count(*) // count(DISTINCT row_no) AS n_links FROM links GROUP BY vec_id
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM embeddings JOIN components USING (vec_id) LEFT JOIN degrees USING (vec_id)
