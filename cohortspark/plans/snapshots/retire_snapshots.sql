WITH listed AS (
    SELECT root_id, unnest(snapshot_ids) AS snapshot_id, generate_subscripts(snapshot_ids, 1) AS place FROM sample_docs
),
live AS (
    SELECT root_id, list(snapshot_id ORDER BY place) AS staying
    FROM listed JOIN snapshots USING (snapshot_id) WHERE snapshot_name <> 'open_release' GROUP BY root_id
)
SELECT root_id, CASE WHEN snapshot_ids IS NOT NULL THEN coalesce(staying, []) END AS snapshot_ids,
    coalesce(len(snapshot_ids), 0) - coalesce(len(staying), 0) AS removed_count,
    CASE WHEN removed_count = 0 THEN 'unchanged' WHEN staying IS NULL THEN 'deleted' ELSE 'trimmed' END AS outcome
FROM sample_docs LEFT JOIN live USING (root_id)
