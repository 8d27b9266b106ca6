SELECT 'root_id' AS field_name, 'keyword' AS field_kind, true AS is_system, count(root_id) AS doc_count FROM sample_docs
UNION ALL SELECT 'snapshot_ids', 'keyword', true, count(*) FILTER (list_count(snapshot_ids) > 0) FROM sample_docs
UNION ALL SELECT 'date_created', 'unmapped', false, count(date_created) FROM sample_docs
UNION ALL SELECT 'family_id', 'keyword', false, count(family_id) FROM sample_docs
UNION ALL SELECT 'population', 'keyword', false, count(population) FROM sample_docs
UNION ALL SELECT 'population_description', 'text', false, count(population_description) FROM sample_docs
UNION ALL SELECT 'super_population', 'keyword', false, count(super_population) FROM sample_docs
UNION ALL SELECT 'super_population_description', 'text', false, count(super_population_description) FROM sample_docs
UNION ALL SELECT 'phase1_e_platform', 'keyword', false, count(phase1_e_platform) FROM sample_docs
UNION ALL SELECT 'phase1_lc_centers', 'keyword', false, count(phase1_lc_centers) FROM sample_docs
UNION ALL SELECT 'ebv_coverage', 'keyword', false, count(ebv_coverage) FROM sample_docs
UNION ALL SELECT 'gender', 'unmapped', false, count(gender) FROM sample_docs
UNION ALL SELECT 'total_lc_sequence', 'unmapped', false, count(total_lc_sequence) FROM sample_docs
UNION ALL SELECT 'centers', 'unmapped', false, count(*) FILTER (list_count(centers) > 0) FROM sample_docs
UNION ALL SELECT 'data_files', 'unmapped', false, count(*) FILTER (list_count(data_files) > 0) FROM sample_docs
UNION ALL SELECT 'notes', 'unmapped', false, count(notes) FROM sample_docs
