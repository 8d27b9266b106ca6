WITH RECURSIVE known AS (SELECT * FROM pedigree WHERE individual_id <> '0'),
parents AS (
    SELECT * FROM (SELECT individual_id AS a, unnest([individual_id, paternal_id, maternal_id]) AS b FROM known)
    WHERE b <> '0'
),
links AS (SELECT a, b FROM parents UNION SELECT b, a FROM parents),
kin AS (SELECT a, b FROM links UNION SELECT kin.a, links.b FROM kin JOIN links ON kin.b = links.a)
SELECT a AS individual_id, min(b) AS group_id, count(DISTINCT b) AS group_size, count(DISTINCT family_id) AS family_count
FROM kin LEFT JOIN known ON b = individual_id GROUP BY a
