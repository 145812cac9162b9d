SELECT * REPLACE (
    date_trunc('millisecond', fecha_ejecucion) AS fecha_ejecucion,
    nullif(nullif(mensaje_resultado, ''), 'None') AS mensaje_resultado
)
FROM etl_log
