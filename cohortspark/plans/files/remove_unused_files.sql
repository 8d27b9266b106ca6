WITH files AS (
    FROM file_catalog SEMI JOIN (SELECT file_id FROM file_loads WHERE load_tag = 'nightly-sync') USING (file_id)
),
in_snapshots AS (
    SELECT file_id, count(DISTINCT snapshot_id) AS snapshots
    FROM snapshots JOIN snapshot_roots USING (snapshot_id)
    JOIN files ON starts_with(file_path, '/bam_files/') AND root_value = split_part(substr(file_path, 12), '.', 1)
    WHERE asset_name = 'sample_bam' AND root_value IN (SELECT sample_id FROM sample_info) GROUP BY ALL
),
in_records AS (
    SELECT file_ref AS file_id, count(*) AS records
    FROM (SELECT DISTINCT record_kind, record_id, file_ref FROM lab_records) GROUP BY ALL
)
SELECT file_id, file_path, size_bytes, coalesce(snapshots, 0) AS snapshot_count, coalesce(records, 0) AS record_count,
    if(snapshot_count + record_count = 0, 'removed', 'kept') AS outcome
FROM files LEFT JOIN in_snapshots USING (file_id) LEFT JOIN in_records USING (file_id)
