WITH figures AS (
    SELECT *, false AS incoming FROM {{current_capacity}}
    UNION ALL
    SELECT *, true
    FROM (WITH stg_ciips_capacidad_instalada AS {{stage_capacity}} SELECT * FROM {{current_capacity}})
)
SELECT sede, grupo, servicio, fecha_corte, cantidad, nit,
       CASE WHEN count(*) OVER series = 1 THEN if(incoming, 'NUEVO', 'SIN_NOVEDAD')
            ELSE if(incoming, 'ACTUALIZADO', 'IGNORADO') END AS accion
FROM figures
WINDOW series AS (PARTITION BY sede, grupo, servicio)
QUALIFY row_number() OVER (series ORDER BY fecha_corte DESC, incoming DESC) = 1
