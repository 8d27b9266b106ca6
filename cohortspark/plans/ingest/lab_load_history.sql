WITH judged AS (
    SELECT record_kind, record_id, load_tag,
        record_id IS NOT NULL AND count(*) OVER (PARTITION BY record_kind, record_id, load_tag) = 1 AS is_accepted
    FROM lab_records
),
placed AS (
    SELECT load_tag, is_accepted, load_tag = min(load_tag) OVER versions AS is_first,
        load_tag = max(load_tag) OVER versions AS is_last
    FROM judged WINDOW versions AS (PARTITION BY record_kind, record_id, is_accepted)
)
SELECT load_tag, count(*) FILTER (is_accepted AND is_first) AS inserted_rows,
    count(*) FILTER (is_accepted AND NOT is_first) AS replacing_rows, count(*) FILTER (NOT is_accepted) AS rejected_rows,
    count(*) FILTER (is_accepted AND is_last) AS current_rows
FROM placed GROUP BY load_tag
