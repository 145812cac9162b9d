SELECT prestador_nombre AS institucion,
       clase_prestador AS tipo_prestador,
       nom_descripcion_capacidad AS grupo_servicio,
       capacidad_cantidad AS unidades,
       fecha_corte_capacidad AS fecha_corte,
       CASE WHEN fecha_corte_capacidad BETWEEN '2025-03-01' AND '2025-09-01' THEN 'Requiere Actualización'
            WHEN fecha_corte_capacidad < '2025-03-01' THEN 'Información Desactualizada'
            ELSE 'Información Vigente' END AS semaforo_vigencia
FROM {{matched_records}}
WHERE prestador_id IS NOT NULL
