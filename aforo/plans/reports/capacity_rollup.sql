SELECT CASE WHEN grouping(departamento) = 1 THEN 'NACIONAL'
            WHEN grouping(municipio) = 1 THEN 'DEPARTAMENTO' ELSE 'MUNICIPIO' END AS nivel,
       grupo, departamento, municipio, sum(cantidad)::BIGINT AS unidades,
       count(DISTINCT sede) AS sedes, count(DISTINCT nit) AS prestadores
FROM {{current_capacity}}
GROUP BY grupo, ROLLUP (departamento, municipio)
