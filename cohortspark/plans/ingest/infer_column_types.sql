WITH files AS (
    SELECT source_path, list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM source_objects WHERE target_table IN ('clinical', 'case', 'file')
),
columns AS (
    SELECT source_path, column_no, string_split(lines[1], chr(9))[column_no] AS header, len(lines) - 1 AS line_count,
        list_filter(
            list_transform(lines[2:], lambda line: trim(string_split(line, chr(9))[column_no], ' ')),
            lambda cell: cell NOT IN ('', '''--', 'null')
        ) AS cells
    FROM (SELECT *, unnest(range(1, len(string_split(lines[1], chr(9))) + 1)) AS column_no FROM files)
)
SELECT source_path, column_no::INTEGER AS column_no, replace(replace(header, '# ', ''), ' ', '') AS column_name,
    CASE
        WHEN list_bool_and([regexp_full_match(cell, '-?[0-9]{1,18}') FOR cell IN cells]) THEN 'INTEGER'
        WHEN list_bool_and([regexp_full_match(cell, '-?[0-9]{1,18}(\.[0-9]+)?') FOR cell IN cells]) THEN 'FLOAT'
        ELSE 'STRING'
    END AS datatype,
    len(cells) AS value_count, line_count - len(cells) AS null_count
FROM columns
