SELECT municipiosede AS municipio_codigo,
       clean_municipiosededesc AS municipio_nombre,
       department AS departamento_codigo
FROM {{cleaned_registry}}
QUALIFY row_number() OVER (PARTITION BY municipiosede ORDER BY stg_reps_id) = 1
