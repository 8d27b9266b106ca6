WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
)
SELECT 'has_notes' AS query_name, root_id FROM visible WHERE notes IS NOT NULL
UNION ALL SELECT 'no_centers', root_id FROM visible WHERE coalesce(list_count(centers), 0) = 0
UNION ALL SELECT 'not_lumex', root_id FROM visible WHERE phase1_e_platform IS DISTINCT FROM 'LUMEX'
UNION ALL SELECT 'not_arq', root_id FROM visible WHERE list_contains(centers, 'ARQ') IS NOT TRUE
UNION ALL SELECT 'not_high', root_id FROM visible WHERE (ebv_coverage >= 10) IS NOT TRUE
