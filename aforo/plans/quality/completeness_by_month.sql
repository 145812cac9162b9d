SELECT *, ((20000 * (filas - nulos - vacios) + filas) // (2 * filas) * 0.01)::DECIMAL(5, 2) AS porcentaje_completo
FROM (
    SELECT date_trunc('month', fecha_carga)::DATE AS mes, columna,
           count(*) AS filas,
           count(*) - count(cell) AS nulos,
           count(*) FILTER (regexp_full_match(cell, '[\t-\r\x{85}\p{Z}]*')) AS vacios,
           max(length(cell))::INTEGER AS largo_maximo
    FROM {{source_cells}}
    WHERE tabla = 'stg_ciips_capacidad_instalada'
    GROUP BY ALL
)
