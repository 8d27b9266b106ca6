WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
matches AS (SELECT * FROM visible WHERE super_population = 'NRV'),
counts AS (SELECT count(super_population) AS docs, count(*) FILTER (super_population = 'NRV') AS n FROM visible)
SELECT 'hit' AS section_name, row_number() OVER (ORDER BY root_id)::INTEGER AS row_no, root_id AS item,
    (SELECT ln(1 + (docs - n + 0.5) / (n + 0.5)) FROM counts) AS score, NULL::BIGINT AS doc_count
FROM matches QUALIFY row_no <= 10
UNION ALL
SELECT 'total', 1, NULL, NULL, n FROM counts
UNION ALL
SELECT 'facet', row_number() OVER (ORDER BY count(*) DESC, population)::INTEGER AS row_no, population, NULL, count(*)
FROM matches WHERE population IS NOT NULL GROUP BY population QUALIFY row_no <= 10
