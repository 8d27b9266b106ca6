WITH seen AS (
    SELECT DISTINCT root_id, member_email
    FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs) JOIN policies USING (resource_id)
    WHERE resource_type = 'datasnapshot' AND policy_name = 'reader'
),
cohort AS (
    SELECT root_id, (SELECT count(*) FROM sample_info WHERE sample_id = root_id) AS sample_rows,
        (SELECT count(*) FROM pedigree JOIN (SELECT DISTINCT sample_id, family_id FROM sample_info) USING (family_id)
            WHERE sample_id = root_id) AS pedigree_rows,
        root_id IN (SELECT root_id FROM seen WHERE member_email = 'user_b@lab.example') AS seen_before
    FROM sample_docs JOIN seen USING (root_id)
    WHERE member_email = 'user_a@lab.example' AND super_population = 'NRV'
)
SELECT *, seen_before OR sample_rows = 1 AS seen_after FROM cohort
