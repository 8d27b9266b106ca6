WITH bam AS (
    SELECT *, split_part(substr(file_path, 12), '.', 1) AS sample_id
    FROM file_catalog WHERE starts_with(file_path, '/bam_files/')
),
held AS (
    SELECT snapshot_id, file_id, size_bytes, list_filter(checksums, lambda c: c.checksum_type = 'md5')[1].checksum AS checksum
    FROM (SELECT DISTINCT * FROM snapshot_roots) JOIN bam ON root_value = sample_id
    WHERE NOT contains(substr(file_path, 12), '/') AND sample_id IN (SELECT sample_id FROM sample_info)
)
SELECT snapshot_id, count(file_id) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
    md5(string_agg(checksum, '' ORDER BY checksum)) AS dir_md5
FROM snapshots LEFT JOIN held USING (snapshot_id)
WHERE asset_name = 'sample_bam' GROUP BY ALL
