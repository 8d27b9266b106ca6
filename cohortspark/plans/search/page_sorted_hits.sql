WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
sorted AS (
    SELECT root_id, population, ebv_coverage,
        row_number() OVER (ORDER BY population NULLS LAST, ebv_coverage DESC NULLS LAST, root_id) AS place
    FROM visible
),
remaining AS (
    SELECT 'first' AS page_name, * FROM sorted
    UNION ALL SELECT 'offset', * FROM sorted WHERE place > 20
    UNION ALL SELECT 'after', * FROM sorted
    WHERE population IS NULL OR population > 'OSK' OR population = 'OSK'
        AND (ebv_coverage IS NULL OR ebv_coverage < 12.5 OR ebv_coverage = 12.5 AND root_id > 'KQ')
    UNION ALL SELECT 'after_null', * FROM sorted
    WHERE population IS NULL OR population > 'VEL' OR population = 'VEL' AND ebv_coverage IS NULL AND root_id > 'KQ'
)
SELECT page_name, row_number() OVER (PARTITION BY page_name ORDER BY place)::INTEGER AS row_no,
    root_id, population, ebv_coverage
FROM remaining QUALIFY row_no <= 10
