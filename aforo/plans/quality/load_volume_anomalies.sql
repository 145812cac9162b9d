SELECT log_id, tabla_destino, fecha_ejecucion, registros_insertados,
       sum(registros_insertados) OVER recent / 10 AS media_previa
FROM etl_log
WHERE estado = 'EXITOSO' AND registros_insertados IS NOT NULL AND tabla_destino <> 'PIPELINE_GLOBAL'
WINDOW recent AS (PARTITION BY tabla_destino ORDER BY log_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 10 AND media_previa > 0
    AND 4 * abs(10 * registros_insertados - sum(registros_insertados) OVER recent)
        > sum(registros_insertados) OVER recent
