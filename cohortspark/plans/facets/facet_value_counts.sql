WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
)
SELECT 'root_id' AS field_name, count(root_id) AS value_count, count(DISTINCT root_id) AS distinct_count,
    count(*) - count(root_id) AS missing_count
FROM visible
UNION ALL
SELECT 'population', count(population), count(DISTINCT population), count(*) - count(population) FROM visible
UNION ALL
SELECT 'family_id', count(family_id), count(DISTINCT family_id), count(*) - count(family_id) FROM visible
UNION ALL
SELECT 'ebv_coverage', count(ebv_coverage), count(DISTINCT ebv_coverage), count(*) - count(ebv_coverage) FROM visible
UNION ALL
SELECT 'centers', count(center), count(DISTINCT center),
    (SELECT count(*) FROM visible WHERE coalesce(list_count(centers), 0) = 0)
FROM (SELECT unnest(centers) AS center FROM visible)
