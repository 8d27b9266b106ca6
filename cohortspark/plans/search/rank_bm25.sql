WITH visible AS (
    SELECT * FROM sample_docs
    WHERE root_id IN (
        SELECT root_id
        FROM (SELECT root_id, unnest(snapshot_ids) AS resource_id FROM sample_docs)
        JOIN policies USING (resource_id)
        WHERE resource_type = 'datasnapshot' AND policy_name = 'reader' AND member_email = 'user_a@lab.example'
    )
),
texts AS (
    SELECT root_id, 'notes' AS field, notes AS body FROM visible
),
words AS (SELECT root_id, field, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}]+')) AS word FROM texts),
lengths AS (SELECT root_id, field, count(*) AS dl FROM words GROUP BY ALL),
corpus AS (SELECT field, count(*) AS docs, avg(dl) AS avgdl FROM lengths GROUP BY ALL),
found AS (
    SELECT root_id, field, word, count(*)::DOUBLE AS tf, count(*) OVER (PARTITION BY field, word)::DOUBLE AS n
    FROM words WHERE word IN ('blood', 'sample', 'contamination') GROUP BY root_id, field, word
),
field_scores AS (
    SELECT root_id, field,
        sum(ln(1 + (docs - n + 0.5) / (n + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
    FROM found JOIN lengths USING (root_id, field) JOIN corpus USING (field) GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, root_id)::INTEGER AS row_no, root_id, score
FROM field_scores QUALIFY row_no <= 10
