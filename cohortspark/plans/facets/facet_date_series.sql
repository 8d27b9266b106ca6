WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
placed AS (SELECT root_id, date_trunc('month', make_timestamp(epoch_us(date_created)))::TIMESTAMP AS start FROM visible),
months AS (
    SELECT start::DATE AS month_start, count(root_id) AS doc_count
    FROM (SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM placed)
    LEFT JOIN placed USING (start) GROUP BY ALL
)
SELECT *, sum(doc_count) OVER (ORDER BY month_start)::BIGINT AS running_count,
    doc_count - lag(doc_count) OVER (ORDER BY month_start) AS count_change,
    avg(doc_count) OVER (ORDER BY month_start ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS moving_avg
FROM months
