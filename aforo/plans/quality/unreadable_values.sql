WITH records AS {{cleaned_capacity}}
SELECT 'fecha_corte' AS columna, fecha_corte AS valor, count(*) AS registros, min(stg_ciips_id) AS primer_id
FROM records
WHERE ilegible
GROUP BY ALL
UNION ALL
SELECT 'num_cantidad_capacidad_instalada', num_cantidad_capacidad_instalada, count(*), min(stg_ciips_id)
FROM records
WHERE NOT es_numerica AND num_cantidad_capacidad_instalada IS NOT NULL
GROUP BY ALL
