SELECT record_kind, record_id, load_tag, file_ref
FROM lab_records
WHERE file_ref IS NOT NULL AND file_ref NOT IN (SELECT file_id FROM file_catalog)
