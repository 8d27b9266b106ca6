WITH timed AS (
    SELECT line_id, l.load_tag, size_bytes, submitted_at, completed_at,
        (epoch_us(completed_at) - epoch_us(submitted_at)) / 1e6 AS seconds
    FROM file_loads l JOIN file_catalog USING (file_id)
    WHERE load_state = 'succeeded' AND completed_at > submitted_at
),
at_start AS (
    SELECT a.line_id, count(*) AS under_way
    FROM timed a
    JOIN timed b ON a.load_tag = b.load_tag AND b.submitted_at <= a.submitted_at AND a.submitted_at < b.completed_at
    GROUP BY ALL
)
SELECT load_tag, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes, avg(seconds) AS mean_seconds,
    max(seconds) AS max_seconds, sum(size_bytes) / 1e6 / sum(seconds) AS mb_per_second, max(under_way) AS peak_parallel
FROM timed JOIN at_start USING (line_id) GROUP BY ALL
