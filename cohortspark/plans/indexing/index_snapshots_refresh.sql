WITH sole AS (
    SELECT * FROM sample_info WHERE sample_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY sample_id) = 1
),
listed AS (
    SELECT DISTINCT snapshots.*, root_value
    FROM snapshots JOIN snapshot_roots USING (snapshot_id)
    WHERE asset_name IN ('sample_pedigree', 'sample_bam')
),
joins AS (
    SELECT sample_id, list(snapshot_id ORDER BY created_at, snapshot_id) AS joined
    FROM listed JOIN sole ON root_value = sample_id GROUP BY ALL
)
SELECT sample_id AS root_id,
    list_concat(coalesce(held, []), list_filter(joined, lambda id: list_contains(held, id) IS NOT TRUE)) AS snapshot_ids,
    TIMESTAMPTZ '2025-01-01 00:00:00+00' AS date_created,
    family_id, population, population_description, super_population,
    super_population_description, phase1_e_platform, phase1_lc_centers, ebv_coverage, NULL AS notes
FROM joins JOIN sole USING (sample_id)
LEFT JOIN (SELECT root_id AS sample_id, snapshot_ids AS held FROM sample_docs) USING (sample_id)
UNION ALL
SELECT root_id, snapshot_ids, date_created, family_id, population, population_description, super_population,
    super_population_description, phase1_e_platform, phase1_lc_centers, ebv_coverage, notes
FROM sample_docs ANTI JOIN joins ON root_id = sample_id
