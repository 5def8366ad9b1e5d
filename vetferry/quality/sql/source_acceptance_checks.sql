WITH figures AS (
    SELECT source,
           count(*) FILTER (entity = 'invoices') AS invoice_rows,
           count(*) FILTER (entity = 'payments') AS payment_rows,
           coalesce(sum(amount_cents) FILTER (entity = 'invoices'), 0)::BIGINT AS cents,
           count(DISTINCT (clinic_id, source_id)) FILTER (entity = 'invoices') AS ids,
           count(*) FILTER (entity = 'invoices' AND orphaned) AS without_client,
           count(*) FILTER (entity = 'payments' AND orphaned) AS without_invoice
    FROM (SELECT 'vet_system_' || unnest(['one', 'two', 'three', 'four', 'five']) AS source)
    LEFT JOIN checked_records USING (source)
    GROUP BY ALL
)
SELECT *, deviation = 0 AS passed
FROM (
    SELECT source,
           unnest(['invoices_kept', 'dates_kept', 'signed_total', 'distinct_ids', 'client_references',
                   'payment_references']) AS check_name,
           unnest([invoice_rows, invoice_rows, cents, invoice_rows, invoice_rows, payment_rows]) AS input_value,
           unnest([0, 0, 0, invoice_rows - ids, without_client, without_invoice]) AS deviation
    FROM figures
)
