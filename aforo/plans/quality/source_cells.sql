-- One row per value of a source column in either staging table.
SELECT 'stg_reps_prestadores' AS tabla, fecha_carga, columna, cell
FROM stg_reps_prestadores
UNPIVOT INCLUDE NULLS (cell FOR columna IN (COLUMNS(* EXCLUDE (stg_reps_id, fecha_carga))))
UNION ALL
SELECT 'stg_ciips_capacidad_instalada', fecha_carga, columna, cell
FROM stg_ciips_capacidad_instalada
UNPIVOT INCLUDE NULLS (cell FOR columna IN (COLUMNS(* EXCLUDE (stg_ciips_id, fecha_carga))))
