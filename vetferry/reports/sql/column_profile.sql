WITH cells AS (
    SELECT table_name, column_name, value FROM feed_rows
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (clinic_id, invoice_id, client_id, vet_id, invoice_date))
    UNION ALL
    SELECT 'staged_clients', column_name, value FROM staged_clients
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (clinic_id, client_id, name))
    UNION ALL
    SELECT 'staged_pets', column_name, value FROM staged_pets
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (clinic_id, pet_id, client_id, name))
    UNION ALL
    SELECT 'staged_payments', column_name, value FROM staged_payments
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (clinic_id, payment_id, invoice_id))
),
declared AS (
    SELECT table_name, unnest(['clinic_id', 'invoice_id', 'client_id', 'vet_id', 'invoice_date']) AS column_name
    FROM (
        SELECT unnest(['sys1_invoices', 'sys1_archive', 'sys2_sales', 'sys3_ledger', 'sys4_documents', 'sys5_charges'])
    ) feeds (table_name)
    UNION ALL SELECT 'staged_clients', unnest(['clinic_id', 'client_id', 'name'])
    UNION ALL SELECT 'staged_pets', unnest(['clinic_id', 'pet_id', 'client_id', 'name'])
    UNION ALL SELECT 'staged_payments', unnest(['clinic_id', 'payment_id', 'invoice_id'])
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length
FROM declared
LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
