WITH ancestors AS (
    SELECT *, '/' || coalesce(array_to_string(segments[1:depth], '/'), '') AS dir_path
    FROM (
        SELECT *, unnest(range(len(segments))) AS depth
        FROM (SELECT *, string_split(substr(file_path, 2), '/') AS segments FROM file_catalog)
    )
),
objects AS (
    SELECT file_path AS object_path, 'file' AS file_type, len(string_split(file_path, '/')) - 1 AS depth,
        file_id, size_bytes
    FROM file_catalog
    UNION SELECT dir_path, 'directory', depth, NULL, NULL FROM ancestors
),
requests(request_name, path, top, levels) AS (
    VALUES ('root', '/', 0, 1), ('alone', '/bam_files', 1, 0), ('project', '/cases/ONC-LUNG', 2, 2),
        ('full', '/cases', 1, -1), ('absent', '/cases/ONC', 2, -1)
)
SELECT request_name, object_path, file_type, (depth - top)::INTEGER AS levels_down, file_id, size_bytes
FROM requests JOIN objects ON path IN ('/', object_path) OR starts_with(object_path, path || '/')
WHERE levels = -1 OR depth - top <= levels
UNION ALL
SELECT 'by_id', file_path, 'file', 0, file_id, size_bytes
FROM file_catalog WHERE file_id IN (SELECT file_id FROM file_loads WHERE load_tag = 'nightly-sync')
