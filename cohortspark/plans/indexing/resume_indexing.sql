WITH sole AS (
    SELECT * FROM sample_info WHERE sample_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY sample_id) = 1
),
listed AS (
    SELECT DISTINCT snapshots.*, root_value
    FROM snapshots JOIN snapshot_roots USING (snapshot_id)
    WHERE asset_name IN ('sample_pedigree', 'sample_bam')
),
held AS (SELECT DISTINCT root_id, unnest(snapshot_ids) AS snapshot_id FROM sample_docs),
pending AS (
    SELECT * FROM (SELECT snapshot_id, created_at, sample_id AS root_id FROM listed JOIN sole ON root_value = sample_id)
    ANTI JOIN held USING (snapshot_id, root_id)
)
SELECT snapshot_id, root_id,
    CASE
        WHEN root_id NOT IN (SELECT root_id FROM sample_docs)
            AND row_number() OVER (PARTITION BY root_id ORDER BY created_at, snapshot_id) = 1 THEN 'build'
        ELSE 'tag'
    END AS work_kind
FROM pending
