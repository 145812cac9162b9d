SELECT sede, grupo, servicio, fecha_corte, count(*) AS registros,
       min(cantidad) AS minimo, max(cantidad) AS maximo, arg_max(cantidad, stg_ciips_id) AS vigente
FROM {{series_records}}
WHERE es_numerica
GROUP BY ALL
HAVING count(DISTINCT cantidad) > 1
