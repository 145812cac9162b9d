SELECT tabla_origen AS origen_dato,
       coalesce(motivo_rechazo, 'Error no categorizado') AS tipo_error,
       n AS total_registros,
       latest AS ultima_incidencia,
       ((20000 * n + sum(n) OVER ()) // (2 * sum(n) OVER ()) * 0.01)::DECIMAL(5, 2) AS porcentaje_impacto
FROM (
    SELECT tabla_origen, motivo_rechazo, count(*) AS n, max(fecha_rechazo) AS latest
    FROM reject_archive
    GROUP BY ALL
)
