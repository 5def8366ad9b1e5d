WITH corrections AS (
    SELECT * FROM reexported_targets
    WHERE source_id IS NOT NULL AND parent_id IS NOT NULL AND amount_cents IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY exported_at DESC, amount_cents DESC, invoice_date DESC NULLS LAST
    ) = 1
)
SELECT id, clinic_id, source_id, amount_cents, invoice_date, exported_at
FROM (
    SELECT * FROM targets ANTI JOIN corrections USING (id) WHERE table_name = 'sys1_invoices'
    UNION ALL
    SELECT * FROM corrections
)
