WITH sole AS (
    SELECT * FROM sample_info WHERE sample_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY sample_id) = 1
),
listed AS (
    SELECT DISTINCT snapshots.*, root_value
    FROM snapshots JOIN snapshot_roots USING (snapshot_id)
    WHERE asset_name IN ('sample_pedigree', 'sample_bam')
),
grants AS (
    SELECT DISTINCT member_email, resource_id AS snapshot_id
    FROM policies WHERE resource_type = 'datasnapshot' AND policy_name = 'reader'
),
matches AS (
    SELECT DISTINCT member_email, sample_id, population
    FROM grants JOIN listed USING (snapshot_id) JOIN sole ON root_value = sample_id WHERE super_population = 'NRV'
),
totals AS (
    SELECT member_email, count(sample_id) AS total
    FROM (VALUES ('user_a@lab.example'), ('user_b@lab.example'), ('keeper@lab.example')) members(member_email)
    LEFT JOIN matches USING (member_email) GROUP BY ALL
)
SELECT totals.member_email, population, count(sample_id) AS doc_count, total
FROM totals LEFT JOIN matches ON totals.member_email = matches.member_email AND population IS NOT NULL GROUP BY ALL
