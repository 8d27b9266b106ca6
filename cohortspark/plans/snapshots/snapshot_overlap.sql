WITH roots AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot_id) AS size
    FROM (SELECT DISTINCT * FROM snapshot_roots SEMI JOIN snapshots USING (snapshot_id) WHERE root_value IS NOT NULL)
),
pairs AS (
    SELECT a.snapshot_id AS snapshot_a, b.snapshot_id AS snapshot_b, a.size AS roots_a, b.size AS roots_b,
        count(*) AS shared_roots
    FROM roots a JOIN roots b ON a.root_value = b.root_value AND a.snapshot_id < b.snapshot_id GROUP BY ALL
)
SELECT *, shared_roots / (roots_a + roots_b - shared_roots) AS jaccard FROM pairs WHERE jaccard >= 0.5
