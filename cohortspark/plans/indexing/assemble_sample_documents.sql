WITH sole AS (
    SELECT * FROM sample_info WHERE sample_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY sample_id) = 1
),
bam AS (
    SELECT *, split_part(substr(file_path, 12), '.', 1) AS sample_id
    FROM file_catalog WHERE starts_with(file_path, '/bam_files/')
)
SELECT s.sample_id AS root_id, family_id, population,
    (SELECT min(paternal_id) FROM pedigree WHERE individual_id = s.sample_id AND paternal_id <> '0') AS paternal_id,
    (SELECT min(maternal_id) FROM pedigree WHERE individual_id = s.sample_id AND maternal_id <> '0') AS maternal_id,
    (
        SELECT coalesce(list_sort(list(DISTINCT individual_id)), [])
        FROM pedigree p WHERE p.family_id = s.family_id AND individual_id <> s.sample_id
    ) AS relatives,
    (
        SELECT coalesce(list({file_path: file_path, file_id: file_id, size_bytes: size_bytes} ORDER BY file_path), [])
        FROM bam WHERE bam.sample_id = s.sample_id
    ) AS data_files,
    (SELECT count(*) FROM bam WHERE bam.sample_id = s.sample_id) AS file_count,
    (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM bam WHERE bam.sample_id = s.sample_id) AS total_bytes
FROM sole s
