WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
)
SELECT group_field, group_value,
    row_number() OVER (
        PARTITION BY group_field, group_value ORDER BY total_lc_sequence DESC NULLS LAST, root_id
    )::INTEGER AS row_no,
    root_id, total_lc_sequence
FROM visible UNPIVOT (group_value FOR group_field IN (population, family_id))
QUALIFY row_no <= CASE group_field WHEN 'population' THEN 3 ELSE 1 END
