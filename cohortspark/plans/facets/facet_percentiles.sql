WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
)
SELECT super_population, unnest([1, 5, 25, 50, 75, 95, 99]) AS pct,
    unnest(quantile_cont(ebv_coverage, [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])) AS pct_value, count(*) AS value_count
FROM visible WHERE super_population IS NOT NULL AND ebv_coverage IS NOT NULL GROUP BY super_population
