SELECT desde, count(*) AS registros, count(*) - count(prestador_id) AS rechazados,
       ((20000 * rechazados + registros) // (2 * registros) * 0.01)::DECIMAL(5, 2) AS porcentaje
FROM (SELECT prestador_id, fecha_carga::DATE - unnest(range(7))::INTEGER AS desde FROM {{matched_records}})
GROUP BY desde
