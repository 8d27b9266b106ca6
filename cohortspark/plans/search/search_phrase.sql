WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
places AS (
    SELECT root_id, list_filter(range(1, len(words)), lambda i: words[i] = 'cell' AND words[i + 1] = 'line') AS starts
    FROM (SELECT root_id, regexp_extract_all(lower(notes), '[\p{L}\p{N}]+') AS words FROM visible)
)
SELECT root_id, len(starts) AS phrase_count, starts[1] AS first_position FROM places WHERE len(starts) > 0
