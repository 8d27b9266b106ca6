WITH grants AS (
    SELECT DISTINCT member_email, resource_id AS snapshot_id
    FROM policies WHERE resource_type = 'datasnapshot' AND policy_name = 'reader'
),
held AS (SELECT DISTINCT root_id, unnest(snapshot_ids) AS snapshot_id FROM sample_docs)
SELECT member_email, count(DISTINCT root_id) AS doc_count
FROM (SELECT DISTINCT member_email FROM policies)
LEFT JOIN grants USING (member_email)
LEFT JOIN held USING (snapshot_id)
GROUP BY ALL
