WITH stored AS (
    SELECT 'dim_departamento' AS tabla, count(*) AS n, NULL::BIGINT AS units FROM {{dim_department}}
    UNION ALL SELECT 'dim_municipio', count(*), NULL FROM {{dim_municipality}}
    UNION ALL SELECT 'dim_prestador', count(*), NULL FROM {{dim_provider}}
    UNION ALL
    SELECT 'fact_capacidad_instalada', count(*), coalesce(sum(capacidad_cantidad), 0)::BIGINT
    FROM {{fact_capacity}}
    UNION ALL SELECT 'stg_rechazos', count(*), NULL FROM {{rejected_records}}
)
SELECT tabla, if(valid, n, NULL) AS filas, if(valid, units, NULL) AS unidades,
       if(valid, 'EXITOSO', 'FALLIDO') AS estado
FROM (SELECT *, {{model_is_valid}} AS valid FROM stored)
