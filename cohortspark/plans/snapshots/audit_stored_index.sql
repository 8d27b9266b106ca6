WITH audited AS (FROM snapshots WHERE asset_name IN ('sample_pedigree', 'sample_bam')),
live AS (SELECT snapshot_id FROM snapshots WHERE snapshot_name <> 'open_release'),
sole AS (
    SELECT sample_id AS root_id, family_id, population, ebv_coverage
    FROM sample_info WHERE sample_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY sample_id) = 1
),
roots AS (
    SELECT DISTINCT snapshot_id, sole.*
    FROM audited JOIN snapshot_roots USING (snapshot_id) JOIN sole ON root_value = root_id
),
live_roots AS (FROM roots SEMI JOIN live USING (snapshot_id)),
held AS (SELECT DISTINCT unnest(snapshot_ids) AS snapshot_id, root_id, family_id, population, ebv_coverage FROM sample_docs),
still_held AS (FROM held SEMI JOIN live USING (snapshot_id)),
survivors AS (
    SELECT root_id, family_id, population, ebv_coverage FROM sample_docs
    WHERE coalesce(len(snapshot_ids), 0) = 0 OR root_id IN (SELECT root_id FROM still_held)
),
resumed AS (
    FROM still_held
    UNION SELECT snapshot_id, survivors.* FROM live_roots JOIN survivors USING (root_id)
    UNION FROM live_roots ANTI JOIN survivors USING (root_id)
),
indexed AS (
    SELECT 'stored' AS stage_name, * FROM held
    UNION ALL SELECT 'retired', * FROM still_held UNION ALL SELECT 'resumed', * FROM resumed
),
expected AS (
    SELECT 'stored' AS stage_name, * FROM roots
    UNION ALL SELECT 'retired', * FROM live_roots UNION ALL SELECT 'resumed', * FROM live_roots
),
paired AS (
    SELECT stage_name, snapshot_id, e.root_id AS root, i.root_id AS document,
        e.family_id IS DISTINCT FROM i.family_id OR e.population IS DISTINCT FROM i.population
            OR e.ebv_coverage IS DISTINCT FROM i.ebv_coverage AS differs
    FROM expected e FULL JOIN indexed i USING (stage_name, snapshot_id, root_id)
)
SELECT stage_name, snapshot_id, count(document) AS doc_count, coalesce(max(document), '') AS max_root_id,
    count(root) FILTER (document IS NULL) AS pending_count, count(document) FILTER (root IS NULL) AS surplus_count,
    count(*) FILTER (root = document AND differs) AS outdated_count
FROM (SELECT snapshot_id, unnest(['stored', 'retired', 'resumed']) AS stage_name FROM audited)
LEFT JOIN paired USING (stage_name, snapshot_id) GROUP BY ALL
