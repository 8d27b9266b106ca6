WITH sole AS (
    SELECT * FROM sample_info WHERE sample_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY sample_id) = 1
),
listed AS (
    SELECT DISTINCT snapshots.*, root_value
    FROM snapshots JOIN snapshot_roots USING (snapshot_id)
    WHERE asset_name IN ('sample_pedigree', 'sample_bam')
),
held AS (SELECT DISTINCT root_id, unnest(snapshot_ids) AS snapshot_id FROM sample_docs),
expected AS (SELECT snapshot_id, sole.* FROM listed JOIN sole ON root_value = sample_id),
paired AS (
    SELECT coalesce(e.snapshot_id, i.snapshot_id) AS snapshot_id, sample_id, root_id,
        e.family_id IS DISTINCT FROM i.family_id OR e.population IS DISTINCT FROM i.population
            OR e.ebv_coverage IS DISTINCT FROM i.ebv_coverage AS differs
    FROM expected e
    FULL JOIN (FROM held JOIN sample_docs USING (root_id)) i ON e.snapshot_id = i.snapshot_id AND sample_id = root_id
),
counts AS (
    SELECT snapshot_id, count(sample_id) AS expected_count, count(root_id) AS indexed_count,
        count(sample_id) FILTER (root_id IS NULL) AS missing_count,
        count(root_id) FILTER (sample_id IS NULL) AS surplus_count,
        count(*) FILTER (sample_id = root_id AND differs) AS outdated_count
    FROM snapshots LEFT JOIN paired USING (snapshot_id)
    WHERE asset_name IN ('sample_pedigree', 'sample_bam') GROUP BY ALL
)
SELECT *, missing_count + surplus_count + outdated_count = 0 AS in_sync FROM counts
