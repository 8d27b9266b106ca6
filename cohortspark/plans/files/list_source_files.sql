SELECT substr(source_path, 21) AS relative_path,
    regexp_replace(substr(source_path, 21), '/[^/]*$', '') AS folder,
    strlen(body) AS content_bytes, sha256(body) AS sha256
FROM source_objects
WHERE body IS NOT NULL AND starts_with(source_path, 'gs://intake.example/tables/')
    AND (ends_with(source_path, '.json') OR ends_with(source_path, '.tsv'))
