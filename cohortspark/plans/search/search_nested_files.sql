WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
)
SELECT root_id, count(*) AS matching_files, sum(f.size_bytes)::BIGINT AS matching_bytes
FROM (SELECT root_id, unnest(data_files) AS f FROM visible)
WHERE f.file_format = 'bam' AND f.platform = 'SOLVA' AND f.size_bytes >= 10000000000 GROUP BY ALL
