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
SELECT sample_id AS root_id, joined AS snapshot_ids, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS date_created,
    family_id, population, population_description, super_population,
    super_population_description, phase1_e_platform, phase1_lc_centers, ebv_coverage, NULL AS notes
FROM joins JOIN sole USING (sample_id) WHERE sample_id NOT IN (SELECT root_id FROM sample_docs)
UNION ALL
SELECT root_id,
    CASE WHEN joined IS NULL THEN snapshot_ids ELSE list_concat(
        coalesce(snapshot_ids, []), list_filter(joined, lambda id: list_contains(snapshot_ids, id) IS NOT TRUE)
    ) END,
    date_created, family_id, population, population_description, super_population,
    super_population_description, phase1_e_platform, phase1_lc_centers, ebv_coverage, notes
FROM sample_docs LEFT JOIN joins ON root_id = sample_id
