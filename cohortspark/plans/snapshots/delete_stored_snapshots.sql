WITH cut AS (
    SELECT snapshot_id, asset_name, created_at < TIMESTAMPTZ '2022-07-01 00:00:00+00' AS is_old
    FROM snapshots WHERE asset_name IN ('sample_pedigree', 'sample_bam')
),
kept AS (
    SELECT snapshot_id, asset_name, sample_id, family_id
    FROM cut JOIN (SELECT DISTINCT * FROM snapshot_roots) USING (snapshot_id) JOIN sample_info ON root_value = sample_id
),
bam AS (
    SELECT split_part(substr(file_path, 12), '.', 1) AS sample_id
    FROM file_catalog WHERE starts_with(file_path, '/bam_files/')
),
items AS (
    SELECT snapshot_id, 'sample' AS kind FROM kept
    UNION ALL SELECT snapshot_id, 'related'
    FROM (SELECT DISTINCT snapshot_id, family_id FROM kept WHERE asset_name = 'sample_pedigree')
    JOIN pedigree USING (family_id)
    UNION ALL SELECT snapshot_id, 'related'
    FROM (SELECT DISTINCT snapshot_id, sample_id FROM kept WHERE asset_name = 'sample_bam') JOIN bam USING (sample_id)
    UNION ALL SELECT unnest(list_distinct(snapshot_ids)), 'document' FROM sample_docs
)
SELECT snapshot_id, CASE WHEN is_old THEN 'deleted' ELSE 'kept' END AS outcome,
    count(*) FILTER (is_old AND kind <> 'document') AS removed_rows,
    count(*) FILTER (NOT is_old AND kind = 'sample') AS sample_rows,
    count(*) FILTER (NOT is_old AND kind = 'related') AS related_rows,
    count(*) FILTER (NOT is_old AND kind = 'document') AS doc_count
FROM cut LEFT JOIN items USING (snapshot_id) GROUP BY snapshot_id, is_old
UNION ALL
SELECT DISTINCT snapshot_id, 'not_found', NULL, NULL, NULL, NULL FROM snapshot_roots ANTI JOIN snapshots USING (snapshot_id)
