SELECT row_number() OVER (ORDER BY stg_reps_id) AS prestador_id,
       codigoprestador AS codigo_prestador,
       numeroidentificacion AS nit_prestador,
       coalesce(clean_nombreprestador, 'NO REPORTA') AS prestador_nombre,
       coalesce(clean_claseprestador, 'NO REPORTA') AS clase_prestador,
       coalesce(clean_naturalezajuridica, 'NO REPORTA') AS naturaleza_juridica,
       municipiosede AS municipio_codigo
FROM (
    SELECT * FROM {{cleaned_registry}}
    QUALIFY row_number() OVER (PARTITION BY numeroidentificacion ORDER BY stg_reps_id) = 1
)
