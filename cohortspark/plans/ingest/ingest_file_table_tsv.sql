WITH files AS (
    SELECT source_path, list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM source_objects WHERE target_table = 'file'
),
lines AS (
    SELECT source_path, string_split(lines[1], chr(9)) AS headers,
        unnest(lines[2:]) AS line, unnest(range(len(lines) - 1)) AS line_no
    FROM files
),
placed AS (
    SELECT source_path, line_no, place, lower(replace(headers[place], ' ', '')) AS name,
        trim(string_split(line, chr(9))[place], ' ') AS cell
    FROM (SELECT *, unnest(range(1, len(headers) + 1)) AS place FROM lines)
),
records AS (
    SELECT source_path, map_from_entries(list((name, CASE WHEN cell NOT IN ('') THEN cell END))) AS cells
    FROM (SELECT * FROM placed QUALIFY place = max(place) OVER (PARTITION BY source_path, line_no, name))
    GROUP BY source_path, line_no
)
SELECT
    source_path,
    cells['access'] AS "access",
    cells['filename'] AS "filename",
    TRY_CAST(cells['cases'] AS BIGINT) AS "cases",
    cells['project'] AS "project",
    cells['datacategory'] AS "datacategory",
    cells['dataformat'] AS "dataformat",
    cells['filesize'] AS "filesize",
    TRY_CAST(cells['annotations'] AS BIGINT) AS "annotations"
FROM records
WHERE regexp_full_match(cells['cases'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['annotations'], '-?[0-9]{1,18}') IS NOT FALSE
