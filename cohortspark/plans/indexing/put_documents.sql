WITH puts AS (
    SELECT DISTINCT event_seq, root_id, snapshot_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM index_events WHERE event_kind = 'put'
),
newest AS (
    SELECT * FROM puts
    WHERE root_id IS NOT NULL AND json_type(body) = 'OBJECT'
        AND coalesce(json_type(body, '$.family_id'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, '$.population'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, '$.notes'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(body, '$.ebv_coverage'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
    QUALIFY event_seq = max(event_seq) OVER (PARTITION BY root_id)
)
SELECT root_id, list_filter([snapshot_id], lambda id: id IS NOT NULL) AS snapshot_ids,
    body ->> 'family_id' AS family_id, body ->> 'population' AS population, body ->> 'notes' AS notes,
    (body ->> 'ebv_coverage')::DOUBLE AS ebv_coverage, event_seq AS put_seq
FROM newest
UNION ALL
SELECT root_id, snapshot_ids, family_id, population, notes, ebv_coverage, NULL
FROM sample_docs ANTI JOIN newest USING (root_id)
