WITH found AS (
    SELECT 'sys1_invoices' AS table_name, (SELECT count(*) FROM sys1_invoices) AS n, * FROM (DESCRIBE sys1_invoices)
    UNION ALL SELECT 'sys1_archive', (SELECT count(*) FROM sys1_archive), * FROM (DESCRIBE sys1_archive)
    UNION ALL SELECT 'sys1_reexports', (SELECT count(*) FROM sys1_reexports), * FROM (DESCRIBE sys1_reexports)
    UNION ALL SELECT 'sys2_sales', (SELECT count(*) FROM sys2_sales), * FROM (DESCRIBE sys2_sales)
    UNION ALL SELECT 'sys3_ledger', (SELECT count(*) FROM sys3_ledger), * FROM (DESCRIBE sys3_ledger)
    UNION ALL SELECT 'sys4_documents', (SELECT count(*) FROM sys4_documents), * FROM (DESCRIBE sys4_documents)
    UNION ALL SELECT 'sys5_charges', (SELECT count(*) FROM sys5_charges), * FROM (DESCRIBE sys5_charges)
),
-- Each system's layout is taken from its own feed.
layouts AS (
    SELECT source, column_name, column_type
    FROM found
    JOIN (
        VALUES ('sys1_invoices', 'vet_system_one'), ('sys2_sales', 'vet_system_two'),
               ('sys3_ledger', 'vet_system_three'), ('sys4_documents', 'vet_system_four'),
               ('sys5_charges', 'vet_system_five')
    ) owners (table_name, source) USING (table_name)
),
attempts AS (
    SELECT t.table_name, l.source, t.n,
           coalesce(string_agg(l.column_name, ',' ORDER BY l.column_name)
                    FILTER (f.column_type IS NULL), '') AS missing,
           coalesce(string_agg(l.column_name, ',' ORDER BY l.column_name)
                    FILTER (f.column_type <> l.column_type), '') AS mistyped
    FROM (SELECT DISTINCT table_name, n, unnest((SELECT list(DISTINCT source) FROM layouts)) AS source FROM found) t
    JOIN layouts l USING (source)
    LEFT JOIN found f ON f.table_name = t.table_name AND f.column_name = l.column_name
    GROUP BY ALL
)
SELECT table_name, source, missing = '' AND mistyped = '' AS accepted, missing, mistyped,
       CASE WHEN accepted THEN n END AS row_count
FROM attempts
