WITH matches AS (
    SELECT snapshot_id, snapshot_name, description, created_at, count(*) OVER () AS total
    FROM snapshots
    WHERE (snapshot_name ILIKE '%panel%' OR description ILIKE '%panel%') AND snapshot_id IN (
        SELECT resource_id FROM policies WHERE resource_type = 'datasnapshot' AND member_email = 'user_a@lab.example'
    )
)
SELECT 'newest' AS request_name, row_number() OVER (ORDER BY created_at DESC, snapshot_id) AS row_no, *
FROM matches QUALIFY row_no <= 10
UNION ALL
SELECT 'by_name', row_number() OVER (ORDER BY snapshot_name, snapshot_id) AS row_no, *
FROM matches QUALIFY row_no BETWEEN 2 AND 26
