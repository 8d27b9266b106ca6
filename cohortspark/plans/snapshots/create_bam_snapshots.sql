WITH listed AS (
    SELECT DISTINCT snapshots.*, root_value
    FROM snapshots JOIN snapshot_roots USING (snapshot_id)
    WHERE asset_name IN ('sample_pedigree', 'sample_bam')
),
bam AS (
    SELECT *, split_part(substr(file_path, 12), '.', 1) AS sample_id
    FROM file_catalog WHERE starts_with(file_path, '/bam_files/')
),
kept AS (SELECT * FROM listed JOIN sample_info ON root_value = sample_id WHERE asset_name = 'sample_bam')
SELECT snapshot_id, 'sample_info' AS table_name, sample_id, population, NULL AS bam_file_path, NULL AS bam_file_ref
FROM kept
UNION ALL
SELECT snapshot_id, 'bam_file', sample_id, NULL, file_path, file_id
FROM (SELECT DISTINCT snapshot_id, sample_id FROM kept) JOIN bam USING (sample_id)
