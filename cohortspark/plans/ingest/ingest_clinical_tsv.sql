WITH files AS (
    SELECT source_path, list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM source_objects WHERE target_table = 'clinical'
),
lines AS (
    SELECT source_path, string_split(lines[1], chr(9)) AS headers,
        unnest(lines[2:]) AS line, unnest(range(len(lines) - 1)) AS line_no
    FROM files
),
placed AS (
    SELECT source_path, line_no, place, headers[place] AS name,
        trim(string_split(line, chr(9))[place], ' ') AS cell
    FROM (SELECT *, unnest(range(1, len(headers) + 1)) AS place FROM lines)
),
records AS (
    SELECT source_path, map_from_entries(list((name, CASE WHEN cell NOT IN ('', '''--', 'null') THEN cell END))) AS cells
    FROM (SELECT * FROM placed QUALIFY place = max(place) OVER (PARTITION BY source_path, line_no, name))
    GROUP BY source_path, line_no
)
SELECT
    source_path,
    cells['case_id'] AS "case_id",
    cells['case_submitter_id'] AS "case_submitter_id",
    cells['project_id'] AS "project_id",
    TRY_CAST(cells['age_at_index'] AS BIGINT) AS "age_at_index",
    TRY_CAST(cells['days_to_birth'] AS BIGINT) AS "days_to_birth",
    TRY_CAST(cells['days_to_death'] AS BIGINT) AS "days_to_death",
    cells['gender'] AS "gender",
    cells['vital_status'] AS "vital_status",
    TRY_CAST(cells['year_of_birth'] AS BIGINT) AS "year_of_birth",
    cells['ajcc_pathologic_stage'] AS "ajcc_pathologic_stage",
    TRY_CAST(cells['days_to_last_follow_up'] AS BIGINT) AS "days_to_last_follow_up",
    cells['morphology'] AS "morphology",
    cells['primary_diagnosis'] AS "primary_diagnosis",
    TRY_CAST(cells['tumor_depth'] AS DOUBLE) AS "tumor_depth",
    cells['figo_stage'] AS "figo_stage",
    cells['treatment_type'] AS "treatment_type"
FROM records
WHERE regexp_full_match(cells['age_at_index'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['days_to_birth'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['days_to_death'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['year_of_birth'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['days_to_last_follow_up'], '-?[0-9]{1,18}') IS NOT FALSE
    AND regexp_full_match(cells['tumor_depth'], '-?[0-9]{1,18}(\.[0-9]+)?') IS NOT FALSE
