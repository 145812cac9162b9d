WITH summaries AS (
    SELECT fecha_ejecucion, estado, unnest(regexp_extract(
        coalesce(mensaje_resultado, ''),
        '^QUALITY_TESTS: Test 1 - Integridad Referencial \(0 huérfanos\): (PASSED|FAILED|WARNING) '
        || '\((\d{1,12}) detectados\) \| Test 2 - No nulos en campos clave \(dim_prestador\): '
        || '(PASSED|FAILED|WARNING) \| Test 3 - Balance de registros \(Staging vs Core\+Rechazos\): '
        || '(PASSED|FAILED|WARNING) \(STG:(\d{1,12}) \| CORE:\d{1,12} \| RECH:(\d{1,12})\)$',
        ['status_1', 'orphans', 'status_2', 'status_3', 'staged', 'rejects']))
    FROM etl_log
    WHERE tabla_destino = 'PIPELINE_GLOBAL'
)
SELECT date_trunc('month', fecha_ejecucion)::DATE AS mes,
       count(*) AS ejecuciones,
       count(*) FILTER (estado = 'FALLIDO') AS fallidas,
       count(*) FILTER (status_1 <> '') AS legibles,
       count(*) FILTER (status_1 IN ('FAILED', 'WARNING')) AS alertas_1,
       count(*) FILTER (status_2 IN ('FAILED', 'WARNING')) AS alertas_2,
       count(*) FILTER (status_3 IN ('FAILED', 'WARNING')) AS alertas_3,
       sum(('0' || orphans)::BIGINT)::BIGINT AS huerfanos,
       sum(('0' || staged)::BIGINT)::BIGINT AS preparados,
       sum(('0' || rejects)::BIGINT)::BIGINT AS rechazos
FROM summaries
GROUP BY 1
