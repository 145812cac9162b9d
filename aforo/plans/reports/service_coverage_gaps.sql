WITH latest AS {{current_capacity}}, covered AS (
    SELECT DISTINCT padded_municipality, grupo, true AS offered
    FROM latest JOIN {{registered_sites}} ON sede = codigohabilitacionsede
    WHERE cantidad > 0
), asked AS (
    SELECT DISTINCT padded_municipality, department,
           unnest((SELECT list(DISTINCT grupo) FROM latest)) AS grupo
    FROM {{cleaned_registry}}
    WHERE municipiosede IS NOT NULL
)
SELECT padded_municipality AS municipio_codigo, grupo,
       count(offered) OVER (PARTITION BY department, grupo) AS alternativas
FROM asked LEFT JOIN covered USING (padded_municipality, grupo)
QUALIFY offered IS NULL
