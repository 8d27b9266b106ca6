WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
placed AS (SELECT root_id, floor(ebv_coverage / 5)::BIGINT * 5 AS bucket_start FROM visible)
SELECT bucket_start, count(root_id) AS doc_count
FROM (SELECT unnest(generate_series(min(bucket_start), max(bucket_start), 5)) AS bucket_start FROM placed)
LEFT JOIN placed USING (bucket_start) GROUP BY ALL
