WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
placed AS (
    SELECT root_id, ebv_coverage, list_max([f.size_bytes FOR f IN data_files]) AS file_bytes,
        unnest([
            CASE WHEN ebv_coverage < 10 THEN 'low' END,
            CASE WHEN ebv_coverage >= 5 AND ebv_coverage < 30 THEN 'middle' END,
            CASE WHEN ebv_coverage >= 30 THEN 'high' END,
            CASE WHEN ebv_coverage IS NULL THEN 'missing' END,
            CASE WHEN population = 'VEL' THEN 'vel' END,
            CASE WHEN list_contains(centers, 'ARQ') THEN 'arq' END,
            CASE WHEN population = 'XXX' THEN 'nobody' END,
            'all'
        ]) AS bucket_name
    FROM visible
)
SELECT bucket_name, count(root_id) AS doc_count, max(root_id) AS max_root_id, max(ebv_coverage) AS max_ebv_coverage,
    max(file_bytes) AS max_file_bytes
FROM (SELECT unnest(['low', 'middle', 'high', 'missing', 'vel', 'arq', 'nobody', 'all']) AS bucket_name)
LEFT JOIN placed USING (bucket_name) GROUP BY ALL
