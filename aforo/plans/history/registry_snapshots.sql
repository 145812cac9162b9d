-- The earlier extracts and the registry, numbered in order of date.
SELECT *, dense_rank() OVER (ORDER BY extract_date) AS snapshot
FROM (
    SELECT * FROM reps_extracts WHERE extract_date < '2026-03-01'
    UNION ALL BY NAME
    SELECT stg_reps_id AS extract_row_id, DATE '2026-03-01' AS extract_date, * FROM stg_reps_prestadores
)
