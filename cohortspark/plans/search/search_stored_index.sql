WITH events AS (
    SELECT DISTINCT event_seq, event_kind, root_id, snapshot_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM index_events WHERE root_id IS NOT NULL
),
deciding AS (
    SELECT * FROM events
    WHERE event_kind = 'delete' OR event_kind = 'put' AND json_type(body) = 'OBJECT'
        AND coalesce(json_type(body, '$.family_id'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, '$.population'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, '$.notes'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, '$.ebv_coverage'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    QUALIFY event_seq = max(event_seq) OVER (PARTITION BY root_id)
),
stored AS (
    SELECT root_id, [snapshot_id] AS snapshot_ids, body ->> 'population' AS population, body ->> 'notes' AS notes,
        event_seq AS put_seq
    FROM deciding WHERE event_kind = 'put'
    UNION ALL
    SELECT root_id, snapshot_ids, population, notes, NULL FROM sample_docs ANTI JOIN deciding USING (root_id)
)
SELECT root_id, population, notes, put_seq FROM stored
WHERE list_has_any(regexp_extract_all(lower(notes), '[\p{L}\p{N}]+'), ['blood', 'sample'])
    AND list_has_any(snapshot_ids, (
        SELECT list(resource_id) FROM policies
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    ))
