-- One edit leaves a name's first third or its last third as it was.
WITH names AS (
    SELECT clinic_id, name, length(name) AS n, count(DISTINCT (source, client_id)) AS clients
    FROM client_names WHERE name IS NOT NULL GROUP BY ALL
),
ends AS (
    SELECT DISTINCT *, unnest([left(name, width), right(name, width)]) AS piece
    FROM (SELECT *, unnest([n // 3, (n - 1) // 3]) AS width FROM names)
),
candidates AS (
    SELECT DISTINCT clinic_id, a.name AS name_a, b.name AS name_b, a.clients AS clients_a, b.clients AS clients_b
    FROM ends a JOIN ends b USING (clinic_id, piece)
    WHERE a.name < b.name AND abs(a.n - b.n) <= 1
)
SELECT DISTINCT * EXCLUDE (i)
FROM (SELECT *, unnest(range(greatest(length(name_a), length(name_b)))) AS i FROM candidates)
WHERE left(name_a, i) = left(name_b, i)
  AND substr(name_a, i + 1 + (length(name_a) >= length(name_b))::INT)
    = substr(name_b, i + 1 + (length(name_b) >= length(name_a))::INT)
