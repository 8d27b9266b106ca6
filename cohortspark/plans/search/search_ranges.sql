WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
)
SELECT 'number' AS query_name, root_id FROM visible WHERE ebv_coverage >= 10 AND ebv_coverage < 20
UNION ALL SELECT 'open_ended', root_id FROM visible WHERE total_lc_sequence > 30000000000
UNION ALL SELECT 'date', root_id FROM visible
    WHERE date_created >= TIMESTAMPTZ '2023-01-01 00:00:00+00' AND date_created < TIMESTAMPTZ '2024-01-01 00:00:00+00'
UNION ALL SELECT 'text', root_id FROM visible WHERE family_id > 'FM12' AND family_id <= 'FM2'
UNION ALL SELECT 'list', root_id FROM visible WHERE len(list_filter(centers, lambda c: c >= 'C' AND c < 'E')) > 0
