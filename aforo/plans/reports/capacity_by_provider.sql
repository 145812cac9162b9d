SELECT prestador_id, clean_nom_grupo_capacidad AS grupo, nit_prestador, prestador_nombre,
       count(*) AS hechos, sum(capacidad_cantidad)::BIGINT AS unidades,
       count(DISTINCT clean_nom_descripcion_capacidad) AS servicios,
       min(fecha_corte_capacidad) AS primer_corte, max(fecha_corte_capacidad) AS ultimo_corte
FROM {{matched_records}}
WHERE prestador_id IS NOT NULL
GROUP BY ALL
