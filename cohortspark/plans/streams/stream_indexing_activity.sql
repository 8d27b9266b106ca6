SELECT make_timestamp(epoch_us(published_at))::DATE AS event_day, event_kind, count(*) AS delivery_count,
    count(DISTINCT event_seq) AS event_count, count(DISTINCT event_seq) FILTER (root_id IS NULL) AS no_root_count,
    max(event_seq) AS max_event_seq
FROM index_events GROUP BY ALL
