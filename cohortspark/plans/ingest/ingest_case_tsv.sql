WITH files AS (
    SELECT source_path, list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM source_objects WHERE target_table = 'case'
),
lines AS (
    SELECT source_path, string_split(lines[1], chr(9)) AS headers,
        unnest(lines[2:]) AS line, unnest(range(len(lines) - 1)) AS line_no
    FROM files
),
placed AS (
    SELECT source_path, line_no, place, lower(replace(replace(headers[place], '# ', ''), ' ', '')) AS name,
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
    cells['caseid'] AS "caseid",
    cells['project'] AS "project",
    cells['primarysite'] AS "primarysite",
    cells['gender'] AS "gender",
    TRY_CAST(cells['files'] AS BIGINT) AS "files",
    TRY_CAST(cells['seq'] AS BIGINT) AS "seq",
    TRY_CAST(cells['exp'] AS BIGINT) AS "exp",
    TRY_CAST(cells['snv'] AS BIGINT) AS "snv",
    TRY_CAST(cells['cnv'] AS BIGINT) AS "cnv",
    TRY_CAST(cells['meth'] AS BIGINT) AS "meth",
    TRY_CAST(cells['clinical'] AS BIGINT) AS "clinical",
    TRY_CAST(cells['bio'] AS BIGINT) AS "bio",
    TRY_CAST(cells['mutations'] AS BIGINT) AS "mutations",
    TRY_CAST(cells['genes'] AS BIGINT) AS "genes",
    TRY_CAST(cells['slides'] AS BIGINT) AS "slides"
FROM records
WHERE regexp_full_match(cells['files'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['seq'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['exp'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['snv'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['cnv'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['meth'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['clinical'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['bio'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['mutations'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['genes'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['slides'], '-?[0-9]{1,18}') IS NOT FALSE
