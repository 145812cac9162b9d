WITH failures AS (
    SELECT log_id, fecha_ejecucion,
           if(fecha_ejecucion <= lag(fecha_ejecucion) OVER (ORDER BY fecha_ejecucion, log_id)
                  + INTERVAL 60 MINUTES, 0, 1) AS opens
    FROM etl_log
    WHERE estado = 'FALLIDO'
)
SELECT min(fecha_ejecucion) AS inicio, max(fecha_ejecucion) AS fin, count(*) AS fallos,
       min(log_id) AS primer_log_id
FROM (SELECT *, sum(opens) OVER (ORDER BY fecha_ejecucion, log_id) AS incident FROM failures)
GROUP BY incident
