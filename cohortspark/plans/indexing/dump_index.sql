SELECT root_id, snapshot_ids, date_created, population, ebv_coverage, centers, notes FROM sample_docs
