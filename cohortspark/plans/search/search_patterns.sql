WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
)
SELECT 'wildcard' AS query_name, root_id, 12::DOUBLE AS score FROM visible WHERE root_id LIKE 'VZ%1_'
UNION ALL SELECT 'literal', root_id, 1 FROM visible WHERE starts_with(family_id, 'FM_')
UNION ALL SELECT 'list_wildcard', root_id, 1 FROM visible WHERE len(list_filter(centers, lambda c: c LIKE '_LY%')) > 0
UNION ALL SELECT 'prefix', root_id, 1 FROM visible WHERE starts_with(phase1_lc_centers, 'ARQ,')
UNION ALL SELECT 'regexp', root_id, 1 FROM visible WHERE regexp_full_match(family_id, 'FM[1-4][0-9]*[05]')
