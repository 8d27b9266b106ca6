WITH held AS (SELECT DISTINCT root_id, unnest(snapshot_ids) AS snapshot_id FROM sample_docs)
SELECT snapshot_id, snapshot_name, count(root_id) AS doc_count, coalesce(max(root_id), '') AS max_root_id
FROM snapshots LEFT JOIN held USING (snapshot_id) GROUP BY ALL
