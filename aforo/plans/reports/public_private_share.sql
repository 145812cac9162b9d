SELECT * EXCLUDE (units),
       units - publicas - privadas - mixtas AS otras,
       ((20000 * publicas + units) // (2 * units) * 0.01)::DECIMAL(5, 2) AS porcentaje_publico
FROM (
    SELECT departamento, grupo, sum(cantidad)::BIGINT AS units,
           sum(if(naturaleza_juridica = 'PÚBLICA', cantidad, 0))::BIGINT AS publicas,
           sum(if(naturaleza_juridica = 'PRIVADA', cantidad, 0))::BIGINT AS privadas,
           sum(if(naturaleza_juridica = 'MIXTA', cantidad, 0))::BIGINT AS mixtas
    FROM {{current_capacity}}
    LEFT JOIN {{dim_provider}} ON nit IS NOT DISTINCT FROM nit_prestador
    WHERE cantidad > 0
    GROUP BY ALL
)
