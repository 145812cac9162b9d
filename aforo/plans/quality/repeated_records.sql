WITH registry AS (
    SELECT 'stg_reps_prestadores' AS tabla, min(stg_reps_id) AS primer_id, max(stg_reps_id) AS ultimo_id,
           count(*) AS registros, numeroidentificacion AS nit, * EXCLUDE (stg_reps_id, fecha_carga)
    FROM stg_reps_prestadores
    GROUP BY ALL
), capacity AS (
    SELECT 'stg_ciips_capacidad_instalada' AS tabla, min(stg_ciips_id) AS primer_id,
           max(stg_ciips_id) AS ultimo_id, count(*) AS registros, nit_ips AS nit,
           * EXCLUDE (stg_ciips_id, fecha_carga)
    FROM stg_ciips_capacidad_instalada
    GROUP BY ALL
)
SELECT tabla, primer_id, ultimo_id, registros, nit
FROM (SELECT * FROM registry UNION ALL BY NAME SELECT * FROM capacity)
WHERE registros > 1
