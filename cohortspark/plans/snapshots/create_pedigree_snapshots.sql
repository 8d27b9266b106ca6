WITH listed AS (
    SELECT DISTINCT snapshots.*, root_value
    FROM snapshots JOIN snapshot_roots USING (snapshot_id)
    WHERE asset_name IN ('sample_pedigree', 'sample_bam')
),
kept AS (SELECT * FROM listed JOIN sample_info ON root_value = sample_id WHERE asset_name = 'sample_pedigree')
SELECT snapshot_id, 'sample_info' AS table_name, sample_id AS row_id, family_id, population, relationship FROM kept
UNION ALL
SELECT snapshot_id, 'pedigree', individual_id, family_id, population, relationship
FROM (SELECT DISTINCT snapshot_id, family_id FROM kept) JOIN pedigree USING (family_id)
