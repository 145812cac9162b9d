SELECT row_number() OVER (ORDER BY stg_ciips_id) AS capacidad_id,
       prestador_id,
       nom_grupo_capacidad AS servicio_codigo,
       nom_descripcion_capacidad AS servicio_nombre,
       capacidad_cantidad,
       fecha_corte_capacidad
FROM {{matched_records}}
WHERE prestador_id IS NOT NULL
