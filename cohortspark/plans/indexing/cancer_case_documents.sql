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
),
cases AS (
    SELECT cells['case_id'] AS case_id, min(cells['project_id']) AS project_id,
        min(cells['vital_status']) AS vital_status,
        list_sort(list_distinct(list(cells['treatment_type']))) AS treatments
    FROM records WHERE cells['case_id'] IS NOT NULL GROUP BY ALL
),
downloaded AS (
    SELECT unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]')) AS entry
    FROM source_objects WHERE target_table = 'biospecimen'
),
samples AS (
    SELECT entry ->> 'case_id' AS case_id, unnest(json_extract(entry, '$.samples[*]')) AS item
    FROM downloaded WHERE json_type(entry, '$.case_id') = 'VARCHAR'
),
specimens AS (
    SELECT case_id,
        count(DISTINCT item ->> 'sample_id') FILTER (json_type(item, '$.sample_id') = 'VARCHAR') AS ids,
        list(DISTINCT item ->> 'sample_type') FILTER (json_type(item, '$.sample_type') = 'VARCHAR') AS kinds
    FROM samples GROUP BY ALL
)
SELECT cases.*, coalesce(ids, 0) AS specimen_count, list_sort(coalesce(kinds, [])) AS specimen_types
FROM cases LEFT JOIN specimens USING (case_id)
