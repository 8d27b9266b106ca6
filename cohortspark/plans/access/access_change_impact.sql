WITH grants AS (
    SELECT DISTINCT member_email, resource_id AS snapshot_id
    FROM policies WHERE resource_type = 'datasnapshot' AND policy_name = 'reader'
),
held AS (SELECT DISTINCT root_id, unnest(snapshot_ids) AS snapshot_id FROM sample_docs),
decided AS (
    SELECT member_email, resource_id AS snapshot_id, arg_max(change_kind, change_id) AS kind,
        max(change_id) AS last_change_id, arg_max(changed_at, change_id) AS last_changed_at
    FROM policy_changes
    WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND change_kind IN ('add', 'remove') GROUP BY ALL
),
pairs AS (
    SELECT member_email, snapshot_id, granted IS TRUE AS was, coalesce(kind = 'add', true) AS will
    FROM (SELECT *, true AS granted FROM grants) FULL JOIN decided USING (member_email, snapshot_id)
),
seen AS (
    SELECT member_email, root_id, bool_or(was) AS was, bool_or(will) AS will
    FROM pairs JOIN held USING (snapshot_id) GROUP BY ALL
)
SELECT member_email, count(*) FILTER (was) AS docs_before, count(*) FILTER (will) AS docs_after,
    count(*) FILTER (will AND NOT was) AS docs_gained, count(*) FILTER (was AND NOT will) AS docs_lost
FROM (SELECT DISTINCT member_email FROM decided) LEFT JOIN seen USING (member_email) GROUP BY ALL
