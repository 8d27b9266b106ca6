WITH records AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM lab_records),
donors AS (
    SELECT DISTINCT snapshot_id, records.*
    FROM snapshots JOIN snapshot_roots USING (snapshot_id) JOIN records ON root_value = record_id
    WHERE asset_name = 'donor_libraries' AND record_kind = 'donor'
),
biosamples AS (
    SELECT DISTINCT snapshot_id, r.* EXCLUDE (link)
    FROM donors JOIN (SELECT *, unnest(donated_by) AS link FROM records) r ON link = donors.record_id
    WHERE r.record_kind = 'biosample'
),
activities AS (
    SELECT snapshot_id, records.*
    FROM (SELECT DISTINCT snapshot_id, unnest(used_by) AS link FROM biosamples) JOIN records ON link = record_id
    WHERE record_kind = 'activity'
),
libraries AS (
    SELECT snapshot_id, records.*
    FROM (SELECT DISTINCT snapshot_id, unnest(output_ids) AS link FROM activities) JOIN records ON link = record_id
    WHERE record_kind = 'library'
)
SELECT snapshot_id, record_kind, record_id, load_tag
FROM (FROM donors UNION ALL FROM biosamples UNION ALL FROM activities UNION ALL FROM libraries)
