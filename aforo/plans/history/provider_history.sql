WITH snapshots AS {{registry_snapshots}}, states AS (
    SELECT numeroidentificacion AS nit, snapshot, extract_date, municipiosede,
           coalesce(regexp_replace(upper(COLUMNS('^(nombreprestador|claseprestador|naturalezajuridica)$')),
                                   '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'),
                    'NO REPORTA') AS '\0'
    FROM snapshots
    WHERE numeroidentificacion IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot, numeroidentificacion ORDER BY extract_row_id) = 1
), runs AS (
    SELECT nit, nombreprestador, claseprestador, naturalezajuridica, municipiosede, run,
           min(extract_date) AS valido_desde, max(snapshot) + 1 AS snapshot
    FROM (
        SELECT *, snapshot - row_number() OVER (
            PARTITION BY nit, nombreprestador, claseprestador, naturalezajuridica, municipiosede
            ORDER BY snapshot) AS run
        FROM states
    )
    GROUP BY ALL
)
SELECT nit AS nit_prestador,
       (row_number() OVER (PARTITION BY nit ORDER BY valido_desde))::INTEGER AS numero_version,
       nombreprestador AS prestador_nombre, claseprestador AS clase_prestador,
       naturalezajuridica AS naturaleza_juridica, municipiosede AS municipio_codigo,
       valido_desde, extract_date AS valido_hasta
FROM runs LEFT JOIN (SELECT DISTINCT snapshot, extract_date FROM snapshots) USING (snapshot)
