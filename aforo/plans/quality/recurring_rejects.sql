WITH dated AS (
    SELECT copy ->> 'nit_prestador' AS nit_prestador, fecha_rechazo::DATE AS rejected_on,
           rejected_on - (dense_rank() OVER (PARTITION BY nit_prestador ORDER BY rejected_on))::INTEGER AS run
    FROM {{archived_copies}}
    WHERE fecha_rechazo IS NOT NULL AND json_type(copy, '$.nit_prestador') = 'VARCHAR'
      AND nit_prestador <> ''
)
SELECT nit_prestador, count(*) AS rechazos, count(DISTINCT rejected_on) AS dias,
       min(rejected_on) AS primer_dia, max(rejected_on) AS ultimo_dia, max(streak) AS racha_maxima
FROM (SELECT *, count(DISTINCT rejected_on) OVER (PARTITION BY nit_prestador, run) AS streak FROM dated)
GROUP BY 1
HAVING dias > 1
