SELECT nit_prestador, codigo_prestador, prestador_nombre, clase_prestador, naturaleza_juridica,
       municipio_codigo, count(*) AS registros
FROM {{dim_provider}}
JOIN stg_reps_prestadores ON numeroidentificacion IS NOT DISTINCT FROM nit_prestador
GROUP BY ALL
