SELECT file_id, file_path, size_bytes, load_tag
FROM file_catalog ANTI JOIN (SELECT file_id FROM file_loads WHERE load_tag = 'nightly-sync') USING (file_id)
