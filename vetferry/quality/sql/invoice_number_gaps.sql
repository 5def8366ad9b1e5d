WITH numbers AS (
    SELECT DISTINCT source, clinic_id, regexp_extract(invoice_id, '^[^0-9]*') AS series,
           regexp_extract(invoice_id, '[0-9]+')::BIGINT AS number
    FROM invoices
    WHERE length(regexp_extract(invoice_id, '[0-9]+')) BETWEEN 1 AND 18
)
SELECT source, clinic_id, series, number + 1 AS first_missing,
       lead(number) OVER (PARTITION BY source, clinic_id, series ORDER BY number) - 1 AS last_missing,
       last_missing - number AS missing_count
FROM numbers
QUALIFY missing_count > 0
