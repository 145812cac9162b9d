SELECT stg_ciips_id,
       CASE WHEN fecha_carga < '2025-01-01' THEN 1 WHEN fecha_carga < '2026-01-01' THEN 2 ELSE 3 END AS lote,
       prestador_id,
       nom_grupo_capacidad AS servicio_codigo,
       nom_descripcion_capacidad AS servicio_nombre,
       capacidad_cantidad,
       fecha_corte_capacidad,
       date_trunc('month', fecha_corte_capacidad)::DATE AS mes_corte
FROM {{matched_records}}
WHERE prestador_id IS NOT NULL
