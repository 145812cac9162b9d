WITH reported AS (
    SELECT DISTINCT c_digo_sede AS sede, date_trunc('month', fecha_corte_capacidad)::DATE AS mes
    FROM {{cleaned_capacity}}
    WHERE c_digo_sede IS NOT NULL AND fecha_corte_capacidad < '2026-03-01'
), silent AS (
    SELECT sede, unnest(generate_series(min(mes), DATE '2026-02-01', INTERVAL 1 MONTH))::DATE AS mes
    FROM reported
    GROUP BY sede
    EXCEPT SELECT * FROM reported
)
SELECT sede, min(mes) AS desde, max(mes) AS hasta, count(*)::INTEGER AS meses,
       max(mes) = '2026-02-01' AS abierto
FROM (
    SELECT *, year(mes) * 12 + month(mes) - row_number() OVER (PARTITION BY sede ORDER BY mes) AS run
    FROM silent
)
GROUP BY sede, run
