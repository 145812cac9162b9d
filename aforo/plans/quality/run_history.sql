WITH closings AS (
    SELECT log_id, estado, fecha_ejecucion FROM etl_log WHERE tabla_destino = 'PIPELINE_GLOBAL'
), steps AS (
    SELECT closings.log_id, min(step.fecha_ejecucion) AS started, count(*) AS steps,
           count(*) FILTER (registros_leidos <> registros_insertados) AS uneven,
           last(registros_insertados ORDER BY step.log_id)
               FILTER (tabla_destino = 'stg_ciips_capacidad_instalada') AS preparados,
           last(registros_insertados ORDER BY step.log_id)
               FILTER (tabla_destino = 'fact_capacidad_instalada') AS hechos,
           last(registros_insertados ORDER BY step.log_id)
               FILTER (tabla_destino = 'stg_rechazos') AS rechazos
    FROM etl_log AS step ASOF JOIN closings ON step.log_id < closings.log_id
    WHERE tabla_destino <> 'PIPELINE_GLOBAL'
    GROUP BY 1
)
SELECT log_id, estado, least(fecha_ejecucion, started) AS inicio,
       coalesce(steps, 0) AS pasos, coalesce(uneven, 0) AS cargas_descuadradas,
       preparados, hechos, rechazos,
       CASE preparados = hechos + rechazos WHEN true THEN 'PASSED' WHEN false THEN 'WARNING' END AS balance
FROM closings LEFT JOIN steps USING (log_id)
