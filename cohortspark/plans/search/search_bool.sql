WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
met AS (
    SELECT root_id, ((gender = 'female') IS TRUE)::INTEGER AS female, ((ebv_coverage >= 15) IS TRUE)::INTEGER AS covered,
        ((population = 'VEL') IS TRUE)::INTEGER AS vel, (list_contains(centers, 'ARQ') IS TRUE)::INTEGER AS arq
    FROM visible
    WHERE super_population IN ('NRV', 'KOA', 'ZEP') AND phase1_e_platform IS DISTINCT FROM 'IONQUE'
        AND list_contains(centers, 'HALQ') IS NOT TRUE
)
SELECT root_id, (1.2 + 2 * female + 0.5 * covered + 3 * (vel + 0.25 * arq))::DOUBLE AS score
FROM met WHERE female + covered + greatest(vel, arq) >= 2
