WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_b@lab.example'
    )
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, root_id)::INTEGER AS row_no, root_id, ebv_coverage, score
FROM (SELECT *, 2 * ln(2 + greatest(coalesce(ebv_coverage, 0), 0)) AS score FROM visible WHERE gender = 'female')
QUALIFY row_no <= 100
