WITH listed AS (
    SELECT DISTINCT snapshots.*, root_value
    FROM snapshots JOIN snapshot_roots USING (snapshot_id)
    WHERE asset_name IN ('sample_pedigree', 'sample_bam')
)
SELECT snapshot_id, row_number() OVER (PARTITION BY snapshot_id ORDER BY sample_id) AS row_no, sample_id AS root_id
FROM listed JOIN sample_info ON root_value = sample_id
