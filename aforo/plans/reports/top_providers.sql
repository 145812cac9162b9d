SELECT departamento, grupo,
       (row_number() OVER (market ORDER BY unidades DESC, nit))::INTEGER AS puesto,
       nit, unidades,
       ((20000 * unidades + sum(unidades) OVER market) // (2 * sum(unidades) OVER market)
           * 0.01)::DECIMAL(5, 2) AS porcentaje
FROM (
    SELECT departamento, grupo, nit, sum(cantidad)::BIGINT AS unidades
    FROM {{current_capacity}}
    WHERE cantidad > 0 AND nit <> ''
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY departamento, grupo)
QUALIFY puesto <= 10
