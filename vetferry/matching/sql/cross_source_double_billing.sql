SELECT clinic_id, client_name, invoice_date, amount_cents,
       string_agg(DISTINCT source, ',' ORDER BY source) AS sources, count(*) AS invoice_count
FROM invoices
JOIN (SELECT source, clinic_id, client_id, min(name) AS client_name FROM client_names GROUP BY ALL)
    USING (source, clinic_id, client_id)
WHERE client_name IS NOT NULL AND client_id <> 'WALKIN' AND invoice_date IS NOT NULL AND amount_cents <> 0
GROUP BY ALL
HAVING count(DISTINCT source) > 1
