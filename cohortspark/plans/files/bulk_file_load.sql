WITH checked AS (
    SELECT w.line_id, w.load_tag, w.job_id, w.target_path, s.size_bytes, TRY(from_base64(s.md5_base64)) AS digest,
        CASE
            WHEN NOT starts_with(target_path, '/') THEN 'bad_target'
            WHEN target_path IN (SELECT file_path FROM file_catalog)
                OR line_id > min(line_id) OVER (PARTITION BY target_path) THEN 'target_exists'
            WHEN s.source_path IS NULL THEN 'missing_source'
        END AS problem
    FROM file_loads w LEFT JOIN source_objects s ON w.source_path = s.source_path
    WHERE load_state = 'not_tried'
),
decided AS (
    SELECT *,
        CASE
            WHEN line_id > min(line_id) FILTER (problem IS NOT NULL) OVER (PARTITION BY job_id) THEN 'not_tried'
            WHEN problem IS NULL THEN 'succeeded'
            ELSE 'failed'
        END AS load_state
    FROM checked
)
SELECT line_id, load_tag, job_id, target_path, load_state,
    CASE WHEN load_state = 'failed' THEN problem END AS error_code,
    CASE WHEN load_state = 'succeeded' THEN size_bytes END AS size_bytes,
    CASE WHEN load_state = 'succeeded' AND octet_length(digest) = 16 THEN lower(hex(digest)) END AS md5,
    CASE WHEN load_state = 'succeeded' THEN regexp_replace(
        sha256(to_json({job_id: job_id, line_id: line_id, target_path: target_path})::VARCHAR),
        '(.{8})(.{4})(.{3})(.{3})(.{12}).*', '\1-\2-8\3-a\4-\5'
    ) END AS file_id
FROM decided
