WITH grants AS (
    SELECT DISTINCT member_email, resource_id AS snapshot_id
    FROM policies WHERE resource_type = 'datasnapshot' AND policy_name = 'reader'
)
SELECT member_email,
    coalesce(list(snapshot_id ORDER BY snapshot_id) FILTER (snapshot_id IS NOT NULL), []) AS snapshot_ids,
    count(snapshot_id) AS snapshot_count
FROM (SELECT DISTINCT member_email FROM policies) LEFT JOIN grants USING (member_email) GROUP BY ALL
