WITH listed AS (
    SELECT DISTINCT snapshots.*, root_value
    FROM snapshots JOIN snapshot_roots USING (snapshot_id)
    WHERE asset_name IN ('sample_pedigree', 'sample_bam')
),
wanted AS (SELECT * FROM listed WHERE root_value IN (SELECT sample_id FROM sample_info))
SELECT snapshot_id, root_value AS root_id, 'built' AS outcome, root_value AS root_row_id, snapshot_name,
    data_project AS snapshot_data_project, '2025-01-01 00:00:00' AS date_created,
    epoch_ms(TIMESTAMP '2025-01-01 00:00:00') AS created_millis, [snapshot_id] AS snapshot_ids
FROM wanted WHERE data_project IS NOT NULL
UNION ALL BY NAME
SELECT snapshot_id, root_value AS root_id, 'empty_output' AS outcome FROM wanted WHERE data_project IS NULL
