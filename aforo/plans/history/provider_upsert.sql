WITH stored AS (
    WITH stg_reps_prestadores AS {{last_extract}} SELECT * FROM {{dim_provider}}
), incoming AS {{dim_provider}}, unchanged AS (
    SELECT * EXCLUDE (prestador_id) FROM stored INTERSECT SELECT * EXCLUDE (prestador_id) FROM incoming
)
SELECT stored.prestador_id, incoming.* EXCLUDE (prestador_id),
       if(EXISTS (SELECT 1 FROM unchanged WHERE nit_prestador IS NOT DISTINCT FROM stored.nit_prestador),
          'SIN_CAMBIO', 'ACTUALIZADO') AS accion
FROM stored JOIN incoming ON stored.nit_prestador IS NOT DISTINCT FROM incoming.nit_prestador
UNION ALL
SELECT *, 'AUSENTE'
FROM stored ANTI JOIN incoming ON stored.nit_prestador IS NOT DISTINCT FROM incoming.nit_prestador
UNION ALL
SELECT (SELECT count(*) FROM stored) + row_number() OVER (ORDER BY prestador_id),
       * EXCLUDE (prestador_id), 'NUEVO'
FROM incoming ANTI JOIN stored ON stored.nit_prestador IS NOT DISTINCT FROM incoming.nit_prestador
