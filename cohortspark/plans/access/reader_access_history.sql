WITH history AS (
    SELECT DISTINCT member_email, resource_id AS snapshot_id, change_id, changed_at, change_kind
    FROM (FROM policy_changes UNION ALL BY NAME SELECT *, 'add' AS change_kind FROM policies)
    WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND change_kind IN ('add', 'remove')
),
turns AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER whole AS places,
        bool_or(change_id IS NULL) OVER whole AS reads_now
    FROM history
    WINDOW whole AS (PARTITION BY member_email, snapshot_id),
        in_order AS (PARTITION BY member_email, snapshot_id ORDER BY change_id NULLS FIRST)
    QUALIFY change_kind <> lag(change_kind, 1, 'remove') OVER in_order
),
periods AS (
    SELECT member_email, snapshot_id, change_id AS granted_by, changed_at AS granted_at,
        lead(change_id) OVER in_order AS revoked_by, lead(changed_at) OVER in_order AS revoked_at,
        coalesce(lead(place) OVER in_order - 1, places) - place AS repeated_adds, reads_now
    FROM turns WINDOW in_order AS (PARTITION BY member_email, snapshot_id ORDER BY place)
    QUALIFY change_kind = 'add'
),
sizes AS (
    SELECT snapshot_id, count(DISTINCT root_id) AS documents
    FROM (SELECT root_id, unnest(snapshot_ids) AS snapshot_id FROM sample_docs) GROUP BY ALL
)
SELECT periods.*, coalesce(documents, 0) AS doc_count FROM periods LEFT JOIN sizes USING (snapshot_id)
