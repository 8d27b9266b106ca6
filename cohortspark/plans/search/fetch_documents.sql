WITH readable AS (
    SELECT resource_id AS snapshot_id FROM policies
    WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
),
wanted AS (
    SELECT DISTINCT root_value AS root_id
    FROM snapshot_roots JOIN snapshots USING (snapshot_id) SEMI JOIN readable USING (snapshot_id)
    WHERE snapshot_name = 'panel_north' AND root_value IS NOT NULL
),
seen AS (
    FROM (SELECT root_id, unnest(snapshot_ids) AS snapshot_id FROM sample_docs) SEMI JOIN readable USING (snapshot_id)
),
visible AS (FROM sample_docs SEMI JOIN seen USING (root_id))
SELECT root_id, visible.root_id IS NOT NULL AS is_found, family_id, population, ebv_coverage, notes
FROM wanted LEFT JOIN visible USING (root_id)
