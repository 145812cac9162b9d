SELECT row_number() OVER (ORDER BY stg_ciips_id) AS rechazo_id,
       motivo_rechazo,
       'stg_ciips_capacidad_instalada' AS tabla_origen,
       json_object('nit_prestador', nit_ips,
                   'servicio_codigo', nom_grupo_capacidad,
                   'servicio_nombre', nom_descripcion_capacidad,
                   'capacidad_cantidad', capacidad_cantidad,
                   'fecha_corte_capacidad', fecha_corte_capacidad,
                   'prestador_id', NULL)::VARCHAR AS registro_crudo,
       TIMESTAMP '2026-03-01' AS fecha_rechazo
FROM {{rejected_records}}
