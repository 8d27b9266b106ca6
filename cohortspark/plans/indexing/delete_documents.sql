SELECT root_id, snapshot_ids, date_created, population
FROM sample_docs ANTI JOIN (SELECT root_id FROM index_events WHERE event_kind = 'delete') USING (root_id)
