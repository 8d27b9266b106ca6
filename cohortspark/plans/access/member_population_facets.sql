WITH grants AS (
    SELECT DISTINCT member_email, resource_id AS snapshot_id
    FROM policies WHERE resource_type = 'datasnapshot' AND policy_name = 'reader'
),
held AS (SELECT DISTINCT root_id, unnest(snapshot_ids) AS snapshot_id FROM sample_docs),
counts AS (
    SELECT member_email, population, count(DISTINCT root_id) AS doc_count
    FROM grants JOIN held USING (snapshot_id) JOIN sample_docs USING (root_id)
    WHERE phase1_e_platform = 'LUMEX' GROUP BY ALL
)
SELECT member_email,
    row_number() OVER (PARTITION BY member_email ORDER BY doc_count DESC, population)::INTEGER AS row_no,
    population, doc_count, total
FROM (SELECT *, sum(doc_count) OVER (PARTITION BY member_email)::BIGINT AS total FROM counts)
WHERE population IS NOT NULL QUALIFY row_no <= 10
