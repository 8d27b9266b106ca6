WITH ancestors AS (
    SELECT *, '/' || coalesce(array_to_string(segments[1:depth], '/'), '') AS dir_path
    FROM (
        SELECT *, unnest(range(len(segments))) AS depth
        FROM (SELECT *, string_split(substr(file_path, 2), '/') AS segments FROM file_catalog)
    )
)
SELECT dir_path, depth::INTEGER AS dir_depth, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
    count(DISTINCT segments[depth + 1]) AS child_count
FROM ancestors GROUP BY ALL
