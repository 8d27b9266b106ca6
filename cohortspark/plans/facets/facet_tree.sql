WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
level_1 AS (
    SELECT 1 AS tree_level, super_population, NULL::VARCHAR AS population, NULL::VARCHAR AS center,
        count(*) AS doc_count, avg(ebv_coverage) AS mean_ebv_coverage
    FROM visible WHERE super_population IS NOT NULL
    GROUP BY super_population ORDER BY count(*) DESC, super_population LIMIT 3
),
level_2 AS (
    SELECT 2, super_population, population, NULL, count(*), avg(ebv_coverage)
    FROM visible SEMI JOIN level_1 USING (super_population) WHERE population IS NOT NULL
    GROUP BY super_population, population
    QUALIFY row_number() OVER (PARTITION BY super_population ORDER BY count(*) DESC, population) <= 3
),
level_3 AS (
    SELECT 3, super_population, population, center, count(*), avg(ebv_coverage)
    FROM (SELECT *, unnest(list_distinct(centers)) AS center FROM visible)
    SEMI JOIN level_2 USING (super_population, population)
    GROUP BY super_population, population, center
    QUALIFY row_number() OVER (PARTITION BY super_population, population ORDER BY count(*) DESC, center) <= 2
)
FROM level_1 UNION ALL FROM level_2 UNION ALL FROM level_3
