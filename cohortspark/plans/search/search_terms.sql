WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
)
SELECT 'term' AS query_name, root_id FROM visible WHERE population = 'VEL'
UNION ALL SELECT 'terms', root_id FROM visible WHERE phase1_e_platform IN ('SOLVA', 'NANORA')
UNION ALL SELECT 'whole_value', root_id FROM visible WHERE phase1_lc_centers = 'BLYX'
UNION ALL SELECT 'list', root_id FROM visible WHERE list_has_any(centers, ['CORV', 'DUNE'])
UNION ALL SELECT 'ids', root_id FROM visible WHERE root_id IN ('KQ00002', 'KQ00004', 'nobody')
UNION ALL SELECT 'token', root_id FROM visible
    WHERE list_contains(regexp_extract_all(lower(population_description), '[\p{L}\p{N}]+'), 'river')
