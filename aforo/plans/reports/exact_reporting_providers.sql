SELECT clean_departamento AS departamento, date_trunc('month', fecha_corte_capacidad)::DATE AS mes,
       count(*) AS registros, count(DISTINCT nit_ips) AS prestadores
FROM {{cleaned_capacity}}
WHERE fecha_corte_capacidad IS NOT NULL AND nit_ips <> ''
GROUP BY clean_departamento, ROLLUP (mes)
