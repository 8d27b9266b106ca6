WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
cohort AS (SELECT * FROM visible WHERE gender = 'female'),
numbers AS (
    SELECT 'ebv_coverage' AS field_name, ebv_coverage AS x FROM cohort
    UNION ALL SELECT 'total_lc_sequence', total_lc_sequence FROM cohort
    UNION ALL SELECT 'data_files.size_bytes', unnest(data_files).size_bytes::DOUBLE FROM cohort
    UNION ALL SELECT unnest(['ebv_coverage', 'total_lc_sequence', 'data_files.size_bytes']), NULL
)
SELECT field_name, count(x) AS value_count, min(x) AS min_value, max(x) AS max_value, coalesce(sum(x), 0) AS sum_value,
    avg(x) AS mean_value, var_pop(x) AS pop_variance, stddev_pop(x) AS pop_stddev
FROM numbers GROUP BY ALL
