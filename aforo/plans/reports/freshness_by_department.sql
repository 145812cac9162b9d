WITH latest AS (
    SELECT departamento_codigo, prestador_id, DATE '2026-03-01' - max(fecha_corte_capacidad) AS days_old
    FROM {{capacity_detail}}
    GROUP BY ALL
), labelled AS (
    SELECT departamento_codigo,
           CASE WHEN days_old BETWEEN 181 AND 365 THEN 'Requiere Actualización'
                WHEN days_old >= 366 THEN 'Información Desactualizada'
                ELSE 'Información Vigente' END AS semaforo_vigencia,
           count(*) AS prestadores, count(*) - count(days_old) AS sin_fecha,
           sum(count(*)) OVER (PARTITION BY departamento_codigo) AS whole
    FROM latest
    GROUP BY 1, 2
)
SELECT * EXCLUDE (whole), ((20000 * prestadores + whole) // (2 * whole) * 0.01)::DECIMAL(5, 2) AS porcentaje
FROM labelled
