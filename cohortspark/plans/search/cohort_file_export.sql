WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
bam AS (
    SELECT *, split_part(substr(file_path, 12), '.', 1) AS sample_id
    FROM file_catalog WHERE starts_with(file_path, '/bam_files/')
)
SELECT root_id, population, file_id, file_path, size_bytes,
    list_filter(checksums, lambda c: c.checksum_type = 'md5')[1].checksum AS md5
FROM visible LEFT JOIN bam ON root_id = sample_id AND ends_with(file_path, '.bam')
WHERE super_population IN ('NRV', 'KOA') AND ebv_coverage >= 10
