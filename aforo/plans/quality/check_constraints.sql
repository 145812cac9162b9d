WITH sites AS (
    SELECT *, count(*) OVER (PARTITION BY tabla, extract_date, codigohabilitacionsede) AS sharing
    FROM (
        SELECT 'stg_reps_prestadores' AS tabla, * FROM stg_reps_prestadores
        UNION ALL BY NAME
        SELECT 'reps_extracts' AS tabla, * FROM reps_extracts
    )
), verdicts AS (
    SELECT tabla, unnest(map_entries(MAP {
        'PK codigohabilitacionsede': codigohabilitacionsede IS NULL OR sharing > 1,
        'NOT_NULL municipiosede': municipiosede IS NULL,
        'NOT_NULL nombreprestador': nombreprestador IS NULL,
        'LENGTH codigoprestador': length(codigoprestador) > 50,
        'LENGTH numeroidentificacion': length(numeroidentificacion) > 20,
        'LENGTH nombreprestador': length(nombreprestador) > 255,
        'LENGTH claseprestador': length(claseprestador) > 100,
        'LENGTH naturalezajuridica': length(naturalezajuridica) > 100,
        'LENGTH municipiosede': length(municipiosede) > 10})) AS rule
    FROM sites
    UNION ALL
    SELECT 'stg_ciips_capacidad_instalada', unnest(map_entries(MAP {
        'FK nit_ips': nit_ips IS NOT NULL AND prestador_id IS NULL,
        'LENGTH nom_grupo_capacidad': length(nom_grupo_capacidad) > 100,
        'LENGTH nom_descripcion_capacidad': length(nom_descripcion_capacidad) > 500}))
    FROM {{matched_records}}
)
SELECT tabla, split_part(rule.key, ' ', 1) AS regla, split_part(rule.key, ' ', 2) AS columna,
       count(*) FILTER (rule.value) AS violaciones, if(violaciones = 0, 'PASSED', 'FAILED') AS estado
FROM verdicts
GROUP BY 1, 2, 3
