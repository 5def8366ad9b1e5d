WITH RECURSIVE members AS (
    SELECT *, dense_rank() OVER (ORDER BY clinic_id, source, client_id) AS node
    FROM client_names WHERE trim(client_id, ' ') <> ''
),
marks AS (
    SELECT node, clinic_id, name AS mark, '' AS pet FROM members WHERE name IS NOT NULL
    UNION
    SELECT node, m.clinic_id, string_split(m.name, ' ')[-1], regexp_replace(trim(lower(p.name), ' '), ' +', ' ', 'g')
    FROM members m
    JOIN staged_pets p ON p.source_system = m.source AND p.clinic_id = m.clinic_id AND p.client_id = m.client_id
    WHERE m.name IS NOT NULL AND trim(p.name, ' ') <> ''
),
links AS (SELECT DISTINCT x.node, y.node AS neighbour FROM marks x JOIN marks y USING (clinic_id, mark, pet)),
reachable (node, reached) AS (
    SELECT node, node FROM members
    UNION
    SELECT r.node, l.neighbour FROM reachable r JOIN links l ON l.node = r.reached
),
homes AS (SELECT node, min(reached) AS head, count(*) AS household_size FROM reachable GROUP BY ALL)
SELECT DISTINCT m.source, m.clinic_id, m.client_id,
       h.source AS household_source, h.client_id AS household_client_id, household_size
FROM homes
JOIN members m USING (node)
JOIN members h ON h.node = homes.head
