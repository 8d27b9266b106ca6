WITH accepted AS (
    SELECT * FROM lab_records WHERE record_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY record_kind, record_id, load_tag) = 1
)
SELECT record_kind, record_id, load_tag, modified_at, primary_consent, aliases, file_ref,
    count(*) OVER (PARTITION BY record_kind, record_id) AS versions
FROM accepted
QUALIFY load_tag = max(load_tag) OVER (PARTITION BY record_kind, record_id)
