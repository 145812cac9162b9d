SELECT departamento_codigo,
       count(DISTINCT municipio_codigo) AS municipios,
       count(DISTINCT prestador_id) AS prestadores,
       count(capacidad_id) AS hechos,
       coalesce(sum(capacidad_cantidad), 0)::BIGINT AS unidades,
       (SELECT count(*) FROM {{rejected_records}}) AS rechazos
FROM {{dim_municipality}}
LEFT JOIN {{dim_provider}} USING (municipio_codigo)
LEFT JOIN {{fact_capacity}} USING (prestador_id)
WHERE {{model_is_valid}}
GROUP BY 1
