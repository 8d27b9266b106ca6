WITH readable AS (
    SELECT snapshot_id, asset_name, snapshot_name = 'panel_south' AS is_avoided FROM snapshots
    WHERE asset_name IN ('sample_pedigree', 'sample_bam') AND snapshot_id IN (
        SELECT resource_id FROM policies
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
held AS (
    SELECT readable.*, sample_id, family_id
    FROM readable JOIN snapshot_roots USING (snapshot_id) JOIN sample_info ON sample_id = root_value
),
pooled AS (
    SELECT sample_id AS root_id, count(DISTINCT snapshot_id) AS source_count,
        CASE
            WHEN NOT EXISTS (FROM readable WHERE is_avoided) THEN 'unverified'
            WHEN bool_or(sample_id IN (SELECT sample_id FROM held WHERE is_avoided)) THEN 'excluded'
            WHEN bool_or(family_id IN (SELECT family_id FROM held WHERE is_avoided)) THEN 'related'
            ELSE 'chosen'
        END AS outcome
    FROM held WHERE asset_name = 'sample_pedigree' AND NOT is_avoided GROUP BY sample_id
)
SELECT pooled.*, outcome = 'chosen' AND sample_rows = 1 AS is_indexed
FROM pooled JOIN (SELECT sample_id AS root_id, count(*) AS sample_rows FROM sample_info GROUP BY ALL) USING (root_id)
