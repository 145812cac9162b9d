SELECT stg_ciips_id, 'HECHO' AS destino, prestador_id, NULL::VARCHAR AS motivo_rechazo,
       capacidad_cantidad, fecha_corte_capacidad
FROM {{matched_records}}
WHERE prestador_id IS NOT NULL
UNION ALL
SELECT stg_ciips_id, 'RECHAZO', NULL, motivo_rechazo, capacidad_cantidad, fecha_corte_capacidad
FROM {{rejected_records}}
