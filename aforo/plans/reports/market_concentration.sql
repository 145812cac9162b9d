WITH held AS (
    SELECT departamento, municipio, grupo, servicio, nit, sum(cantidad) AS units
    FROM {{current_capacity}}
    WHERE cantidad > 0 AND nit <> ''
    GROUP BY ALL
), running AS (
    SELECT *, sum(units) OVER market AS whole,
           sum(units) OVER (market ORDER BY units DESC, nit) - units AS ahead
    FROM held
    WINDOW market AS (PARTITION BY departamento, municipio, grupo, servicio)
)
SELECT departamento, municipio, grupo, servicio, sum(units)::BIGINT AS unidades,
       count(*) AS prestadores, sum(pow(units / whole, 2)) AS indice,
       count(*) FILTER (5 * ahead < 4 * whole) AS prestadores_80
FROM running
GROUP BY ALL
