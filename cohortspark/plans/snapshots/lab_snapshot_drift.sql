WITH accepted AS (
    SELECT * FROM lab_records WHERE record_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY record_kind, record_id, load_tag) = 1
),
cuts AS (
    SELECT snapshot_id, unnest([false, true]) AS is_new,
        'load-at-' || strftime(created_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS created_tag
    FROM snapshots WHERE asset_name = 'donor_libraries'
),
seen AS MATERIALIZED (
    SELECT snapshot_id, is_new, accepted.*, to_json(accepted) AS whole
    FROM cuts JOIN accepted ON is_new OR load_tag <= created_tag
    QUALIFY load_tag = max(load_tag) OVER (PARTITION BY snapshot_id, is_new, record_kind, record_id)
),
donors AS (
    FROM seen SEMI JOIN (SELECT snapshot_id, root_value AS record_id FROM snapshot_roots) USING (snapshot_id, record_id)
    WHERE record_kind = 'donor'
),
biosamples AS (
    FROM seen SEMI JOIN donors d
        ON seen.snapshot_id = d.snapshot_id AND seen.is_new = d.is_new AND list_contains(seen.donated_by, d.record_id)
    WHERE seen.record_kind = 'biosample'
),
activities AS (
    FROM seen SEMI JOIN (SELECT snapshot_id, is_new, unnest(used_by) AS record_id FROM biosamples)
        USING (snapshot_id, is_new, record_id)
    WHERE record_kind = 'activity'
),
libraries AS (
    FROM seen SEMI JOIN (SELECT snapshot_id, is_new, unnest(output_ids) AS record_id FROM activities)
        USING (snapshot_id, is_new, record_id)
    WHERE record_kind = 'library'
),
held AS (FROM donors UNION ALL FROM biosamples UNION ALL FROM activities UNION ALL FROM libraries),
paired AS (
    SELECT snapshot_id, record_kind, record_id, a.load_tag AS cut_version, b.load_tag AS new_version,
        coalesce(list_filter(
            json_keys(a.whole),
            lambda k: k NOT IN ('load_tag', 'modified_at') AND json_extract(a.whole, k) <> json_extract(b.whole, k)
        ), []) AS changed_fields
    FROM (FROM held WHERE NOT is_new) a FULL JOIN (FROM held WHERE is_new) b USING (snapshot_id, record_kind, record_id)
)
SELECT snapshot_id, record_kind, record_id,
    CASE WHEN cut_version IS NULL THEN 'added' WHEN new_version IS NULL THEN 'dropped'
        WHEN len(changed_fields) > 0 THEN 'revised' ELSE 'unchanged' END AS drift,
    cut_version, new_version, changed_fields
FROM paired
