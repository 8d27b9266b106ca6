WITH jobs AS (
    SELECT load_tag, job_id, count(*) AS total_files,
        count(*) FILTER (load_state = 'succeeded') AS succeeded_files,
        count(*) FILTER (load_state = 'failed') AS failed_files,
        count(*) FILTER (load_state = 'not_tried') AS not_tried_files
    FROM file_loads GROUP BY ALL
)
SELECT *, failed_files = 0 AS within_budget,
    sum(total_files) OVER (PARTITION BY load_tag)::BIGINT AS tag_total_files,
    sum(failed_files) OVER (PARTITION BY load_tag)::BIGINT AS tag_failed_files
FROM jobs
