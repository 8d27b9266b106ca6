WITH deciding AS (
    SELECT resource_id, member_email, arg_max(change_kind, change_id) AS change_kind FROM policy_changes
    WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND change_kind IN ('add', 'remove') GROUP BY ALL
),
given AS (SELECT resource_id, member_email FROM policies WHERE resource_type = 'datasnapshot' AND policy_name = 'reader'),
shared AS (FROM given UNION SELECT resource_id, member_email FROM deciding WHERE change_kind = 'add'),
revoked AS (FROM shared EXCEPT SELECT resource_id, member_email FROM deciding WHERE change_kind = 'remove'),
grants AS (
    SELECT 'before' AS stage_name, * FROM given
    UNION ALL SELECT 'shared', * FROM shared UNION ALL SELECT 'revoked', * FROM revoked
),
searches AS (
    FROM (VALUES ('before'), ('shared'), ('revoked')) stages(stage_name),
        (VALUES ('user_a@lab.example'), ('user_b@lab.example'), ('staff_00@lab.example')) members(member_email)
),
visible AS (
    SELECT DISTINCT stage_name, member_email, root_id, super_population, population
    FROM searches JOIN grants USING (stage_name, member_email)
    JOIN (SELECT root_id, super_population, population, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        USING (resource_id)
),
counts AS (
    SELECT stage_name, member_email, count(super_population) AS docs, count(*) FILTER (super_population = 'NRV') AS n
    FROM searches LEFT JOIN visible USING (stage_name, member_email) GROUP BY ALL
)
SELECT stage_name, member_email, 'hit' AS section_name, root_id AS item,
    ln(1 + (docs - n + 0.5) / (n + 0.5)) AS score, NULL::BIGINT AS doc_count
FROM visible JOIN counts USING (stage_name, member_email) WHERE super_population = 'NRV'
UNION ALL
SELECT stage_name, member_email, 'total', NULL, NULL, n FROM counts
UNION ALL
SELECT stage_name, member_email, 'facet', population, NULL, count(*)
FROM visible WHERE super_population = 'NRV' AND population IS NOT NULL GROUP BY ALL
