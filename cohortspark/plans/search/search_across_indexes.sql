WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
grants AS (
    SELECT DISTINCT member_email, resource_id AS snapshot_id
    FROM policies WHERE resource_type = 'datasnapshot' AND policy_name = 'reader'
),
donors AS (SELECT * FROM lab_records WHERE record_kind = 'donor' QUALIFY count(*) OVER (PARTITION BY record_id) = 1)
SELECT 'samples' AS index_name, root_id, population, NULL::DOUBLE AS age_lower_bound FROM visible WHERE gender = 'female'
UNION ALL
SELECT 'donors', record_id, NULL, age_lower_bound
FROM donors
WHERE sex = 'female' AND record_id IN (
    SELECT root_value FROM snapshot_roots JOIN grants USING (snapshot_id) WHERE member_email = 'user_a@lab.example'
)
