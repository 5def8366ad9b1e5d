WITH RECURSIVE named AS (
    SELECT entity, clinic_id, coalesce(client_id, id) AS client, source_id,
           regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS name
    FROM targets WHERE trim(name, ' ') <> ''
),
marks AS (
    SELECT DISTINCT c.clinic_id, client, c.name, p.name AS pet
    FROM named c JOIN named p USING (client)
    WHERE c.entity = 'clients' AND p.entity = 'pets' AND trim(c.source_id, ' ') <> ''
),
links AS (SELECT DISTINCT x.client, y.client AS neighbour FROM marks x JOIN marks y USING (clinic_id, name, pet)),
reachable (client, reached) AS (
    SELECT * FROM links
    UNION
    SELECT r.client, l.neighbour FROM reachable r JOIN links l ON l.client = r.reached
),
merges AS (SELECT client, min(reached) AS survivor FROM reachable GROUP BY ALL HAVING min(reached) <> client)
SELECT entity, id, clinic_id, coalesce(survivor, client_id, invoice_id) AS parent_id, amount_cents
FROM targets LEFT JOIN merges ON client = client_id
WHERE id NOT IN (SELECT client FROM merges)
