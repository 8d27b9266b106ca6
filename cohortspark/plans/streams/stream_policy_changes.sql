WITH grants AS (
    SELECT DISTINCT member_email, resource_id AS snapshot_id
    FROM policies WHERE resource_type = 'datasnapshot' AND policy_name = 'reader'
),
decided AS (
    SELECT member_email, resource_id AS snapshot_id, arg_max(change_kind, change_id) AS kind,
        max(change_id) AS last_change_id, arg_max(changed_at, change_id) AS last_changed_at
    FROM policy_changes
    WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND change_kind IN ('add', 'remove') GROUP BY ALL
)
SELECT member_email, snapshot_id, last_change_id, last_changed_at
FROM grants FULL JOIN decided USING (member_email, snapshot_id)
WHERE kind IS DISTINCT FROM 'remove'
