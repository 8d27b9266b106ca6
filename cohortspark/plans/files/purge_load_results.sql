SELECT line_id, load_tag, job_id, target_path, load_state, file_id
FROM file_loads
WHERE load_tag <> 'nightly-sync'
QUALIFY count(DISTINCT job_id) OVER (PARTITION BY load_tag) = 1
    OR job_id <> first_value(job_id) OVER (PARTITION BY load_tag ORDER BY line_id)
