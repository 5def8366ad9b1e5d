WITH daily AS (
    SELECT * FROM vet_versions
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY vet_id, updated_at
        ORDER BY revision DESC NULLS LAST, active DESC NULLS LAST, name DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM daily
    WINDOW history AS (PARTITION BY vet_id ORDER BY updated_at)
    QUALIFY row_number() OVER history = 1
        OR name IS DISTINCT FROM lag(name) OVER history
        OR active IS DISTINCT FROM lag(active) OVER history
)
SELECT vet_id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY vet_id ORDER BY updated_at) AS valid_to, name, active
FROM changes
