WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_b@lab.example'
    )
),
valued AS (
    SELECT root_id, field_name, term
    FROM visible UNPIVOT (term FOR field_name IN (population, phase1_lc_centers, family_id))
    UNION SELECT root_id, 'centers', unnest(centers) FROM visible
),
ranked AS (
    SELECT field_name, row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, term)::INTEGER AS row_no,
        term, count(*) AS doc_count
    FROM valued WHERE term IS NOT NULL GROUP BY field_name, term
)
SELECT *, coalesce(sum(doc_count) FILTER (row_no > 10) OVER (PARTITION BY field_name), 0)::BIGINT AS other_count
FROM ranked QUALIFY row_no <= 10
