WITH puts AS (
    SELECT DISTINCT event_seq, root_id, snapshot_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM index_events WHERE event_kind = 'put'
),
entries AS (
    SELECT field_name,
        CASE json_type(body, '/' || replace(replace(field_name, '~', '~0'), '/', '~1'))
            WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
        END AS kind
    FROM (SELECT body, unnest(list_distinct(json_keys(body))) AS field_name FROM puts WHERE json_type(body) = 'OBJECT')
),
seen AS (
    SELECT field_name, count(kind) AS doc_count, list_sort(list_distinct(list(kind))) AS json_types
    FROM entries GROUP BY ALL
),
stored AS (
    SELECT column_name AS field_name,
        CASE WHEN column_type = 'DOUBLE' THEN 'number' WHEN column_type LIKE '%[]' THEN 'array' ELSE 'string' END AS kind
    FROM (DESCRIBE sample_docs)
)
SELECT field_name, doc_count, json_types,
    CASE
        WHEN len(json_types) > 1 OR json_types[1] <> kind THEN 'conflict'
        WHEN kind IS NOT NULL THEN 'existing'
        WHEN doc_count = 0 THEN 'skipped'
        ELSE 'added'
    END AS outcome
FROM seen LEFT JOIN stored USING (field_name)
