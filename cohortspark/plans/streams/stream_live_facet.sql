WITH sole AS (
    SELECT * FROM sample_info WHERE sample_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY sample_id) = 1
),
grants AS (
    SELECT DISTINCT member_email, resource_id AS snapshot_id
    FROM policies WHERE resource_type = 'datasnapshot' AND policy_name = 'reader'
),
deletes AS (SELECT root_id, max(event_seq) AS deleted_at FROM index_events WHERE event_kind = 'delete' GROUP BY ALL),
adds AS (
    SELECT root_id, snapshot_id, min(event_seq) AS first_seq, arg_min(published_at, event_seq) AS published_at
    FROM index_events LEFT JOIN deletes USING (root_id)
    WHERE event_kind = 'add' AND snapshot_id IS NOT NULL AND (event_seq > deleted_at) IS NOT FALSE GROUP BY ALL
)
SELECT population, count(DISTINCT root_id) AS doc_count
FROM adds JOIN grants USING (snapshot_id) JOIN sole ON root_id = sample_id
WHERE member_email = 'user_b@lab.example' AND population IS NOT NULL GROUP BY ALL
