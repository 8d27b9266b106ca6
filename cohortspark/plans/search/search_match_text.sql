WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
counted AS (
    SELECT root_id, population,
        len(list_intersect(words, ['saliva', 'café', 'проба']))::INTEGER AS of_any,
        len(list_intersect(words, ['low', 'coverage', 'blood']))::INTEGER AS of_all
    FROM (SELECT *, regexp_extract_all(lower(notes), '[\p{L}\p{N}]+') AS words FROM visible)
)
SELECT 'any' AS query_name, root_id, of_any AS matched_terms FROM counted WHERE of_any > 0
UNION ALL SELECT 'all', root_id, of_all FROM counted WHERE of_all = 3
UNION ALL SELECT 'empty_all', root_id, 0 FROM counted
UNION ALL SELECT 'keyword', root_id, 1 FROM counted WHERE population = 'OSK'
