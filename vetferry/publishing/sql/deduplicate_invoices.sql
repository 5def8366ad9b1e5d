SELECT * EXCLUDE (table_name), count(*) OVER copies - 1 AS dropped_rows,
       (sum(amount_cents) OVER copies - amount_cents)::BIGINT AS dropped_cents
FROM feed_rows
WHERE trim(invoice_id, ' ') <> ''
WINDOW copies AS (PARTITION BY source, clinic_id, invoice_id)
QUALIFY row_number() OVER (
    copies ORDER BY table_name = 'sys1_archive', invoice_date DESC NULLS LAST,
                    amount_cents DESC, client_id DESC, vet_id DESC NULLS LAST
) = 1
