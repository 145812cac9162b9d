SELECT stg_reps_id,
       department AS departamento_codigo,
       clean_departamentodededesc AS departamento_nombre,
       clean_municipiosededesc AS municipio_nombre,
       coalesce(clean_nombreprestador, 'NO REPORTA') AS prestador_nombre,
       coalesce(clean_claseprestador, 'NO REPORTA') AS clase_prestador,
       coalesce(clean_naturalezajuridica, 'NO REPORTA') AS naturaleza_juridica
FROM {{cleaned_registry}}
