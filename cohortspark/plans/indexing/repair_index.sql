WITH sole AS (
    SELECT * FROM sample_info WHERE sample_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY sample_id) = 1
),
chosen AS (FROM snapshots WHERE asset_name IN ('sample_pedigree', 'sample_bam')),
expected AS (
    SELECT DISTINCT snapshot_id, created_at, sample_id AS root_id
    FROM chosen JOIN snapshot_roots USING (snapshot_id) JOIN sole ON root_value = sample_id
),
held AS (
    SELECT root_id, snapshot_id, min(place) AS place
    FROM (SELECT root_id, unnest(snapshot_ids) snapshot_id, generate_subscripts(snapshot_ids, 1) place FROM sample_docs)
    WHERE snapshot_id IS NOT NULL GROUP BY ALL
),
paired AS (
    SELECT *, created_at IS NULL AND snapshot_id IN (SELECT snapshot_id FROM chosen) AS is_surplus
    FROM expected FULL JOIN held USING (root_id, snapshot_id)
),
per_root AS (
    SELECT root_id, count(created_at) > 0 AS belongs,
        coalesce(list(snapshot_id ORDER BY created_at, snapshot_id) FILTER (place IS NULL), []) AS gained_ids,
        coalesce(list(snapshot_id ORDER BY snapshot_id) FILTER (is_surplus), []) AS lost_ids,
        coalesce(list(snapshot_id ORDER BY place NULLS LAST, created_at, snapshot_id) FILTER (NOT is_surplus), [])
            AS ids
    FROM paired GROUP BY ALL
),
planned AS (
    SELECT p.root_id, CASE WHEN d.root_id IS NULL THEN 'build' WHEN ids = [] THEN 'delete' ELSE 'update' END AS repair,
        gained_ids, lost_ids,
        list_filter([
            if(d.family_id IS DISTINCT FROM s.family_id, 'family_id', NULL),
            if(d.population IS DISTINCT FROM s.population, 'population', NULL),
            if(d.population_description IS DISTINCT FROM s.population_description, 'population_description', NULL),
            if(d.super_population IS DISTINCT FROM s.super_population, 'super_population', NULL),
            if(d.super_population_description IS DISTINCT FROM s.super_population_description,
                'super_population_description', NULL),
            if(d.phase1_e_platform IS DISTINCT FROM s.phase1_e_platform, 'phase1_e_platform', NULL),
            if(d.phase1_lc_centers IS DISTINCT FROM s.phase1_lc_centers, 'phase1_lc_centers', NULL),
            if(d.ebv_coverage IS DISTINCT FROM s.ebv_coverage, 'ebv_coverage', NULL)
        ], lambda name: name IS NOT NULL AND belongs AND d.root_id IS NOT NULL) AS changed_fields,
        ids AS snapshot_ids
    FROM per_root p LEFT JOIN sample_docs d ON d.root_id = p.root_id LEFT JOIN sole s ON sample_id = p.root_id
)
SELECT * FROM planned WHERE len(gained_ids) + len(lost_ids) + len(changed_fields) > 0
