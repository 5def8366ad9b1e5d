WITH loaded AS (
    SELECT c_nationkey::VARCHAR AS clinic_id, o_orderkey::VARCHAR AS invoice_id, o_custkey::VARCHAR AS client_id,
           (o_totalprice::VARCHAR::DECIMAL(30, 2) * 100)::BIGINT AS amount_cents,
           strftime(o_orderdate, '%Y-%m-%d') AS invoice_date
    FROM orders
    JOIN customer ON o_custkey = c_custkey
    WHERE c_nationkey IS NOT NULL AND abs(o_totalprice) < 1e15
),
hashed AS (
    SELECT *,
           [md5('10:order_desk' || length(clinic_id) || ':' || clinic_id || tail)
            FOR tail IN ['7:invoice' || length(invoice_id) || ':' || invoice_id,
                         '6:client' || length(client_id) || ':' || client_id]] AS hexes
    FROM loaded
),
keyed AS (
    SELECT *,
           [hex[1:8] || '-' || hex[9:12] || '-3' || hex[14:16] || '-'
                || lower(to_hex(8 + ('0x' || hex[17])::INT % 4)) || hex[18:20] || '-' || hex[21:32]
            FOR hex IN hexes] AS ids
    FROM hashed
)
SELECT ids[1] AS id, 'order_desk' AS source, clinic_id, invoice_id AS source_id, ids[2] AS client_id,
       NULL::VARCHAR AS vet_name, amount_cents, invoice_date
FROM keyed
