WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
scored AS (
    SELECT root_id, phase1_e_platform,
        ((gender = 'female') IS TRUE)::DOUBLE + ((ebv_coverage >= 10) IS TRUE)::DOUBLE
            + (list_contains(centers, 'ARQ') IS TRUE)::DOUBLE AS points
    FROM visible WHERE points >= 2
)
SELECT 'facet' AS section_name, phase1_e_platform AS item, count(*) AS doc_count, NULL::DOUBLE AS score
FROM scored WHERE phase1_e_platform IS NOT NULL GROUP BY phase1_e_platform
UNION ALL
SELECT 'hit', root_id, NULL, points FROM scored WHERE phase1_e_platform = 'SOLVA'
