SELECT *,
       CASE WHEN cantidad_anterior = 0 THEN 'APERTURA' WHEN cantidad = 0 THEN 'CIERRE'
            WHEN cantidad > cantidad_anterior THEN 'AUMENTO' ELSE 'REDUCCION' END AS tipo
FROM (
    SELECT sede, grupo, servicio, fecha_corte, lag(fecha_corte) OVER series AS corte_anterior,
           lag(cantidad) OVER series AS cantidad_anterior, cantidad
    FROM {{series_reports}}
    WHERE es_numerica AND cantidad >= 0
    WINDOW series AS (PARTITION BY sede, grupo, servicio ORDER BY fecha_corte)
)
WHERE cantidad <> cantidad_anterior
