SELECT prestador_id, nit_prestador, prestador_nombre, municipio_codigo,
       count(DISTINCT codigohabilitacionsede) AS sedes
FROM {{dim_provider}}
JOIN stg_reps_prestadores ON numeroidentificacion IS NOT DISTINCT FROM nit_prestador
WHERE clase_prestador = 'IPS' AND prestador_id NOT IN (SELECT prestador_id FROM {{fact_capacity}})
GROUP BY ALL
