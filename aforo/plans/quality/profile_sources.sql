WITH distinct_rows AS (
    SELECT 'stg_reps_prestadores' AS tabla, count(*) AS different
    FROM (SELECT DISTINCT * EXCLUDE (stg_reps_id, fecha_carga) FROM stg_reps_prestadores)
    UNION ALL
    SELECT 'stg_ciips_capacidad_instalada', count(*)
    FROM (SELECT DISTINCT * EXCLUDE (stg_ciips_id, fecha_carga) FROM stg_ciips_capacidad_instalada)
), counted AS (
    SELECT tabla, columna, count(*) - count(cell) AS nulos, count(*) AS filas
    FROM {{source_cells}}
    GROUP BY ALL
)
SELECT tabla,
       (row_number() OVER (PARTITION BY tabla ORDER BY nulos DESC, columna))::INTEGER AS puesto,
       columna, nulos, filas,
       (count(*) OVER (PARTITION BY tabla))::INTEGER AS columnas,
       filas - different AS duplicados
FROM counted JOIN distinct_rows USING (tabla)
QUALIFY puesto <= 10
