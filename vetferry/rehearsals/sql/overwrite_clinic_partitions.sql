WITH first_writes AS (
    SELECT * FROM targets
    WHERE entity = 'payments' AND source = 'vet_system_one'
      AND clinic_id IN ('central', '0042', '42', 'east/2', 'mobile unit', 'er:night')
),
later_writes AS (
    SELECT * FROM targets WHERE entity = 'payments' AND source = 'vet_system_two' AND clinic_id IN ('0042', '42')
)
SELECT id, clinic_id, invoice_id, amount_cents FROM first_writes ANTI JOIN later_writes USING (clinic_id)
UNION ALL
SELECT id, clinic_id, invoice_id, amount_cents FROM later_writes
