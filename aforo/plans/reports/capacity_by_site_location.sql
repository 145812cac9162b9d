WITH placed AS (
    SELECT capacidad_cantidad::BIGINT AS units,
           repeat('0', 5 - length(municipio_codigo)) || municipio_codigo AS booked,
           coalesce(padded_municipality, booked) AS sited
    FROM {{matched_records}}
    LEFT JOIN {{registered_sites}} ON c_digo_sede = codigohabilitacionsede
    WHERE prestador_id IS NOT NULL
)
SELECT municipio_codigo, sum(by_provider)::BIGINT AS unidades_por_prestador,
       sum(by_site)::BIGINT AS unidades_por_sede, sum(by_site - by_provider)::BIGINT AS diferencia
FROM (
    SELECT booked AS municipio_codigo, units AS by_provider, 0 AS by_site FROM placed
    UNION ALL SELECT sited, 0, units FROM placed
)
GROUP BY 1
