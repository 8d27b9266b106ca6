WITH hashed AS (
    SELECT file_id, size_bytes, list_filter(checksums, lambda c: c.checksum_type = 'md5')[1].checksum AS md5 FROM file_catalog
),
copies AS (
    SELECT *, CASE WHEN md5 IS NOT NULL THEN count(*) OVER (PARTITION BY size_bytes, md5) - 1 END AS others FROM hashed
)
SELECT line_id, l.file_id,
    CASE
        WHEN c.file_id IS NULL THEN 'copy_missing'
        WHEN s.source_path IS NULL THEN 'source_missing'
        WHEN c.size_bytes <> s.size_bytes THEN 'size_differs'
        WHEN md5 IS NULL OR md5_base64 IS NULL THEN 'unverified'
        WHEN TRY(unhex(md5) = from_base64(md5_base64)) THEN 'ok'
        ELSE 'checksum_differs'
    END AS verdict,
    others AS same_content_files
FROM file_loads l
LEFT JOIN copies c ON l.file_id = c.file_id
LEFT JOIN source_objects s ON l.source_path = s.source_path
WHERE load_state = 'succeeded'
