SELECT source_path, '/bam_files/' || substr(source_path, 25) AS bam_file_path, file_id IS NOT NULL AS is_found,
    file_id AS bam_file_ref, regexp_replace(description, ' BAM file', '') AS sample_id
FROM source_objects LEFT JOIN file_catalog ON file_path = '/bam_files/' || substr(source_path, 25)
WHERE source_path LIKE 'gs://intake.example/bam/_%'
