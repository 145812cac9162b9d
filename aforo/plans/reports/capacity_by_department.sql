SELECT departamento_codigo, clean_nom_grupo_capacidad AS grupo,
       date_trunc('month', fecha_corte_capacidad)::DATE AS mes, departamento_nombre,
       sum(capacidad_cantidad)::BIGINT AS unidades,
       count(DISTINCT prestador_id) AS prestadores, count(DISTINCT municipio_codigo) AS municipios
FROM {{matched_records}}
JOIN {{dim_municipality}} USING (municipio_codigo)
JOIN {{dim_department}} USING (departamento_codigo)
GROUP BY ALL
