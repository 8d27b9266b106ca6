WITH keyed AS (
    SELECT
        regexp_replace(
            substr(file_path, 2), '^aggregated_aln_0(.*)\.bam$',
            'aggregated_alignment_file_alignment_post_processing_\1', 's'
        ) AS record_id,
        arg_max(file_id, file_path) AS file_id
    FROM file_catalog WHERE NOT contains(substr(file_path, 2), '/') GROUP BY ALL
)
SELECT record_id, load_tag, file_format, size_bytes, coalesce(file_id, file_ref) AS file_ref,
    file_id IS NOT NULL AS patched
FROM lab_records LEFT JOIN keyed USING (record_id)
WHERE record_kind = 'file'
