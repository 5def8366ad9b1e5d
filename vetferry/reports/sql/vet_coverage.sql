SELECT source, clinic_id, count(*) AS invoice_count,
       count(vet_name) AS with_vet, count(*) - count(vet_name) AS without_vet,
       min(invoice_date) AS earliest_date, max(invoice_date) AS latest_date
FROM invoices
LEFT JOIN active_vets USING (vet_id)
GROUP BY ALL
