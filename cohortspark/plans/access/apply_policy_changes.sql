WITH decided AS (
    SELECT resource_type, resource_id, policy_name, member_email, arg_max(change_kind, change_id) AS kind
    FROM policy_changes WHERE change_kind IN ('add', 'remove') GROUP BY ALL
),
in_force AS (
    SELECT * FROM policies
    UNION SELECT * EXCLUDE (kind) FROM decided WHERE kind = 'add'
    EXCEPT SELECT * EXCLUDE (kind) FROM decided WHERE kind = 'remove'
)
SELECT resource_type, resource_id, policy_name, list(member_email ORDER BY member_email) AS members,
    count(*) AS member_count
FROM in_force GROUP BY ALL
