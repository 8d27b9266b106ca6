WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
combinations AS (
    SELECT population, phase1_e_platform, center, count(*) AS doc_count,
        row_number() OVER (ORDER BY population, phase1_e_platform, center) - 1 AS place
    FROM (SELECT *, unnest(list_distinct(centers)) AS center FROM visible)
    WHERE population IS NOT NULL AND phase1_e_platform IS NOT NULL GROUP BY population, phase1_e_platform, center
)
SELECT * EXCLUDE (place), place // 10 + 1 AS page_no, (place % 10 + 1)::INTEGER AS row_no FROM combinations
