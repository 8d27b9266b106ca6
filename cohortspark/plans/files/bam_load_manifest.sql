WITH named AS (
    SELECT source_path, substr(source_path, 25) AS name, row_number() OVER (ORDER BY source_path) AS line_no
    FROM source_objects
    WHERE starts_with(source_path, 'gs://intake.example/bam/') AND contains(substr(source_path, 25), '.')
)
SELECT source_path, '/bam_files/' || name AS target_path, split_part(name, '.', 1) AS sample_id,
    split_part(name, '.', 1) || ' BAM file' AS description, 'application/octet-stream' AS mime_type,
    line_no, (line_no - 1) // 25 + 1 AS batch_no
FROM named
