WITH expected AS (
    SELECT * FROM (
        SELECT 'reps' AS dataset, column_name AS campo, true AS declared
        FROM (DESCRIBE stg_reps_prestadores)
        UNION ALL
        SELECT 'ciips', column_name, true FROM (DESCRIBE stg_ciips_capacidad_instalada)
    )
    WHERE campo NOT IN ('stg_reps_id', 'stg_ciips_id', 'fecha_carga')
), arrived AS (
    SELECT dataset, campo, count(DISTINCT ordinal) AS records
    FROM (SELECT dataset, ordinal, unnest(json_keys(record)) AS campo FROM {{delivered_records}})
    WHERE dataset IN ('reps', 'ciips')
    GROUP BY ALL
)
SELECT dataset, campo, coalesce(records, 0) AS registros,
       CASE WHEN records IS NULL THEN 'FALTANTE' WHEN declared THEN 'PRESENTE' ELSE 'EXTRA' END AS estado
FROM expected FULL JOIN arrived USING (dataset, campo)
