WITH listed AS (
    SELECT DISTINCT snapshots.*, root_value
    FROM snapshots JOIN snapshot_roots USING (snapshot_id)
    WHERE asset_name IN ('sample_pedigree', 'sample_bam')
)
SELECT snapshot_name, sample_id, population, population_description
FROM listed JOIN sample_info ON root_value = sample_id
WHERE population = 'VEL'
