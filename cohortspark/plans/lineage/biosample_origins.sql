WITH RECURSIVE biosamples AS (
    SELECT record_id, min(derived_from) AS parent
    FROM lab_records WHERE record_kind = 'biosample' AND record_id IS NOT NULL GROUP BY ALL
),
walks AS (
    SELECT record_id, parent, [record_id] AS path FROM biosamples
    UNION ALL
    SELECT w.record_id, b.parent, list_append(path, b.record_id)
    FROM walks w JOIN biosamples b ON w.parent = b.record_id WHERE NOT list_contains(path, b.record_id)
),
ends AS (
    SELECT *, list_contains(path, parent) IS TRUE AS loops
    FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY record_id)
)
SELECT record_id, CASE WHEN loops THEN 'cycle' WHEN parent IS NULL THEN 'origin' ELSE 'dangling' END AS outcome,
    CASE WHEN NOT loops THEN path[-1] END AS origin_id, CASE WHEN NOT loops THEN len(path) - 1 END::INTEGER AS hops
FROM ends
