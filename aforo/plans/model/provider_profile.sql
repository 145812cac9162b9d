SELECT prestador_nombre AS nombre_institucion,
       nit_prestador AS numero_nit,
       clase_prestador AS clase_ips,
       naturaleza_juridica AS naturaleza_legal,
       nom_descripcion_capacidad AS descripcion_servicio,
       capacidad_cantidad AS cantidad_reportada,
       fecha_corte_capacidad AS fecha_ultimo_reporte
FROM {{matched_records}}
WHERE prestador_id IS NOT NULL
